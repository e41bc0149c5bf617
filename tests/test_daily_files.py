"""Tests for the daily file store."""

from datetime import date
from random import Random
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from handover import model
from handover.sources import parquet
from handover.sources.parquet import SchemaMismatchError
from handover.sources.tables import Tables
from tests.builders import (
    make_arrow_table,
    make_transfer_records,
    transfers,
    values,
    write_parquet,
)

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


def transfers_with_cutoff(spark, *overrides):
    return transfers(spark, *overrides).withColumn("cutoff_days", F.lit(14))


def get_ids_in_source_order(df):
    return [
        row.conversation_id for row in df.orderBy(*model.SOURCE_ORDER_COLUMNS).collect()
    ]


SCHEMA_MUTATIONS = {
    "conversation_id is missing": lambda table: table.drop_columns("conversation_id"),
    "status is missing": lambda table: table.drop_columns("status"),
    "sla_duration is missing": lambda table: table.drop_columns("sla_duration"),
    "date_requested is missing": lambda table: table.drop_columns("date_requested"),
    "final_error_codes is missing": lambda table: table.drop_columns(
        "final_error_codes"
    ),
    "state is unexpected": lambda table: table.rename_columns({"status": "state"}),
    "conversation_id is bigint, not string": lambda table: table.set_column(
        table.column_names.index("conversation_id"),
        "conversation_id",
        table["sla_duration"],
    ),
}


def write_parquet_parts(directory, *tables):
    for index, table in enumerate(tables):
        write_parquet(directory / f"part-{index:05}.parquet", table)


def with_unsigned_sla_duration(durations):
    table = make_arrow_table(
        make_transfer_records([{}] * len(durations)), model.DAILY_FILE_SCHEMA
    )
    unsigned_durations = pa.array(durations, pa.uint64())
    return table.drop_columns("sla_duration").append_column(
        "sla_duration", unsigned_durations
    )


def test_part_file_schemas_are_validated_on_executors(spark, tmp_path, monkeypatch):
    valid_table = make_arrow_table(make_transfer_records([{}]), model.TRANSFERS_SCHEMA)
    table_dir = tmp_path / "transfers.parquet"
    write_parquet_parts(table_dir, *[valid_table] * 20)
    monkeypatch.setattr(
        parquet, "concurrently", spy := Mock(wraps=parquet.concurrently)
    )
    assert Tables(spark, str(tmp_path)).transfers.count() == 20
    assert len(spy.call_args.args[1]) == 1

    write_parquet(
        table_dir / "part-00013.parquet", valid_table.drop_columns("file_date")
    )
    with pytest.raises(
        SchemaMismatchError, match="part-00013.parquet: file_date is missing"
    ):
        Tables(spark, str(tmp_path)).transfers.count()


def test_reads_table_partitioned_by_file_date(spark, tmp_path):
    transfers_df = transfers(spark, {"file_date": MONDAY}, {"file_date": TUESDAY})
    transfers_df.write.partitionBy("file_date").parquet(
        str(tmp_path / "my tables" / "transfers.parquet")
    )
    assert values(Tables(spark, str(tmp_path / "my tables")).transfers) == values(
        transfers_df
    )


def test_schema_validation_reads_only_parquet_footers(spark, tmp_path, monkeypatch):
    write_parquet_parts(
        tmp_path,
        *[make_arrow_table(make_transfer_records([{}] * 50), model.DAILY_FILE_SCHEMA)]
        * 2,
    )
    for part_file in tmp_path.iterdir():
        # Deliberately corrupt the test file by zeroing everything before the footer.
        footer = part_file.read_bytes()[
            -pq.read_metadata(part_file).serialized_size - 8 :
        ]
        part_file.write_bytes(footer.rjust(part_file.stat().st_size, b"\0"))
    monkeypatch.setattr(
        parquet, "concurrently", spy := Mock(wraps=parquet.concurrently)
    )
    parquet.read_parquet(spark, [str(tmp_path)], model.DAILY_FILE_SCHEMA)
    assert len(spy.call_args.args[1]) == 1
