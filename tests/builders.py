"""Test data builders. All practices, suppliers and IDs are fictional."""

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from handover import model
from handover.functions.paths import daily_file_key

Record = dict[str, Any]

TABLE_SCHEMAS = {
    "transfers": model.TRANSFERS_SCHEMA,
    "early_transfers": model.EARLY_TRANSFERS_SCHEMA,
    "redelivered_transfers": model.REDELIVERED_TRANSFERS_SCHEMA,
    "report_requests": model.REPORT_REQUESTS_SCHEMA,
    "input_files": model.INPUT_FILES_SCHEMA,
    "error_codes": model.ERROR_CODES_SCHEMA,
}

TECHNICAL_FAILURE_FIELDS = {
    "status": model.TECHNICAL_FAILURE,
    "failure_reason": "Final error",
}
LATE_FIELDS = {"status": model.PROCESS_FAILURE, "failure_reason": model.INTEGRATED_LATE}
PENDING_FIELDS = {
    "status": model.PROCESS_FAILURE,
    "failure_reason": model.NOT_INTEGRATED,
}

_DEFAULT_TRANSFER = {
    "file_date": date(2024, 1, 10),
    "date_requested": datetime(2024, 1, 10, 9, 30),
    "last_sender_message_timestamp": datetime(2024, 1, 10, 9, 31),
    "requesting_practice_asid": "001",
    "requesting_practice_name": "Harbour Surgery",
    "requesting_supplier": "Alder",
    "requesting_practice_ods_code": "R1",
    "requesting_practice_sicbl_ods_code": "L1",
    "requesting_practice_sicbl_name": "North",
    "sending_practice_asid": "002",
    "sending_practice_name": "Hill Surgery",
    "sending_supplier": "Birch",
    "sending_practice_ods_code": "S1",
    "sending_practice_sicbl_ods_code": "L2",
    "sending_practice_sicbl_name": "South",
    "sla_duration": 3600,
    "status": model.ON_TIME,
    "final_error_codes": [],
    "sender_error_codes": [],
    "intermediate_error_codes": [],
}


def make_transfer_records(overrides: Iterable[Record]) -> list[Record]:
    """Build a sequentially numbered transfer per dict of overrides, defaulting to on time."""
    return [
        {
            **_DEFAULT_TRANSFER,
            "source_row": index,
            "conversation_id": f"c{index}",
            **override,
        }
        for index, override in enumerate(overrides)
    ]


def make_arrow_table(records: Iterable[Record], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, records: Iterable[Record], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from records, converting via Arrow to keep timestamps timezone-naive."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def transfers(
    spark: SparkSession, *overrides: Record, schema: StructType = model.TRANSFERS_SCHEMA
) -> DataFrame:
    return make_dataframe(spark, make_transfer_records(overrides), schema)


def write_parquet(path: Path, table: pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def write_daily_file(
    root: Path, day: date, *overrides: Record, cutoff_days: int = 14
) -> Path:
    """Write a daily file in the upstream format: a single Parquet file with unsigned durations."""
    table = make_arrow_table(make_transfer_records(overrides), model.DAILY_FILE_SCHEMA)
    index = table.schema.get_field_index("sla_duration")
    path = root / daily_file_key(cutoff_days, day)
    write_parquet(
        path, table.set_column(index, "sla_duration", table[index].cast(pa.uint64()))
    )
    return path


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write the given tables to `data_dir`, creating empty tables for any that are omitted."""
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet(
            data_dir / f"{name}.parquet", make_arrow_table(tables.get(name, []), schema)
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(cell is not None, cell) for cell in row]
    )


def read_csv_lines(path: Path) -> list[str]:
    """Read the lines of a CSV file, or of a directory of part files that must share one header."""
    files = sorted(path.glob("part-*.csv")) if path.is_dir() else [path]
    lines_per_file = [file.read_bytes().decode().split("\n")[:-1] for file in files]
    [header] = {lines[0] for lines in lines_per_file}
    return [header, *(line for lines in lines_per_file for line in lines[1:])]
