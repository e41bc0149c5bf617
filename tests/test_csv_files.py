"""Tests for CSV output: cell formatting and lossless write/read round trips."""

import csv
from datetime import date
from itertools import product
from hypothesis import strategies as st
from handover.sinks.location_export import EXPORT_NAME, export_late_integrations
from tests.builders import (
    LATE_FIELDS,
    PENDING_FIELDS,
    TECHNICAL_FAILURE_FIELDS,
    transfers,
    values,
)

# Synthetic test data: every short string of the characters that CSV tools treat specially.
EDGE_CASE_TEXTS = [
    "".join(characters)
    for length in range(5)
    for characters in product(' ",\\\r\n\t#\0\ufeffx', repeat=length)
]
NULLABLE_TEXT_STRATEGY = st.none() | st.text()
CSV_ROW_STRATEGY = st.tuples(
    NULLABLE_TEXT_STRATEGY,
    NULLABLE_TEXT_STRATEGY,
    st.none() | st.floats(allow_nan=False),
    st.none() | st.datetimes(),
)


def test_export_is_partitioned_by_location_and_sorted(spark, tmp_path, many_partitions):
    location_column = "requesting_practice_sicbl_ods_code"
    large_partition = [
        LATE_FIELDS | {"file_date": date(2024, 1, 2 - n % 2)} for n in range(40)
    ]
    small_partitions = [
        PENDING_FIELDS | {location_column: None},
        LATE_FIELDS | {location_column: ""},
    ]
    transfers_df = transfers(
        spark, *large_partition, *small_partitions, TECHNICAL_FAILURE_FIELDS, {}
    )
    exported_df = export_late_integrations(transfers_df, str(tmp_path))

    assert values(exported_df, "source_row") == [(n,) for n in range(42)]
    files_by_partition = {
        path.name: sorted(path.glob("part-*"))
        for path in (tmp_path / EXPORT_NAME).glob("loc*")
    }
    assert files_by_partition.keys() == {
        "location=code-L1",
        "location=code-",
        "location=none",
    }
    part_files = files_by_partition["location=code-L1"]
    lines = [
        line
        for part_file in part_files
        for line in part_file.read_text().splitlines()[1:]
    ]
    assert len(part_files) > 1
    assert [int(line.split(",")[0]) for line in lines] == [
        *range(1, 40, 2),
        *range(0, 40, 2),
    ]


def test_rerun_overwrites_entire_export(spark, tmp_path):
    export_late_integrations(transfers(spark, LATE_FIELDS), str(tmp_path))
    relocated_df = transfers(
        spark, LATE_FIELDS | {"requesting_practice_sicbl_ods_code": "L9"}
    )
    assert values(
        export_late_integrations(relocated_df, str(tmp_path)), "location_code"
    ) == [("L9",)]
