"""Input tables in a data directory, each a Parquet file or directory named `<name>.parquet`."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from handover import model
from handover.operators.code_book import CodeBook
from handover.operators.rows import union_cutoffs
from handover.sources.parquet import read_parquet


@dataclass(frozen=True)
class Tables:
    """Schema-validated access to the tables in a data directory."""

    spark: SparkSession
    data_dir: str

    @cached_property
    def transfers(self) -> DataFrame:
        """The concatenated daily files of the settled dataset."""
        return self._read("transfers", model.TRANSFERS_SCHEMA)

    @cached_property
    def early_transfers(self) -> DataFrame:
        """Snapshots of the same conversations at shorter `cutoff_days`."""
        return self._read("early_transfers", model.EARLY_TRANSFERS_SCHEMA)

    @cached_property
    def redelivered_transfers(self) -> DataFrame:
        """Redelivered settled files. Each `delivered_at` batch replaces all rows for its day."""
        return self._read("redelivered_transfers", model.REDELIVERED_TRANSFERS_SCHEMA)

    @cached_property
    def report_requests(self) -> DataFrame:
        """The settings of scheduled and ad hoc report runs. Null means not set."""
        return self._read("report_requests", model.REPORT_REQUESTS_SCHEMA)

    @cached_property
    def input_files(self) -> DataFrame:
        """A listing of the daily file store."""
        return self._read("input_files", model.INPUT_FILES_SCHEMA)

    @cached_property
    def code_book(self) -> CodeBook:
        """The error code description lookup, loaded from the `error_codes` table."""
        return CodeBook.from_table(self._read("error_codes", model.ERROR_CODES_SCHEMA))

    @cached_property
    def all_data_sets(self) -> DataFrame:
        """The union of settled and early transfers, with a `cutoff_days` column."""
        return union_cutoffs(self.transfers, self.early_transfers)

    def data_set(self, cutoff_days: int) -> DataFrame:
        """Return the settled or early transfers for one cutoff, with a `cutoff_days` column."""
        if cutoff_days == model.SETTLED_CUTOFF_DAYS:
            return self.transfers.withColumn("cutoff_days", F.lit(cutoff_days))
        return self.early_transfers.filter(F.col("cutoff_days") == cutoff_days)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return read_parquet(
            self.spark, [f"{self.data_dir}/{table_name}.parquet"], schema
        )
