"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from handover.sketches import queries
from handover.sketches.frequent import find_heavy_hitters
from handover.sketches.sampling import stratified_sample
from tests.builders import values
from tests.comparison import fetch_sorted_rows


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    exact_rows = fetch_sorted_rows(
        """SELECT CAST(date_trunc('month', file_date) AS DATE), requesting_supplier,
            sending_supplier, list_sort(list(sla_duration))
        FROM transfers
        WHERE status IN ('Integrated on time', 'Process failure') AND sla_duration >= 0
        GROUP BY ALL""",
        data_dir,
    )
    approx_df = queries.approx_duration_percentiles(spark, data_dir)
    approx_by_group = {row[:3]: row[3:] for row in values(approx_df)}
    assert len(approx_by_group) == len(exact_rows)
    for *group_key, durations in exact_rows:
        count, *estimates = approx_by_group[tuple(group_key)]
        assert count == len(durations)
        assert (
            durations[0]
            <= estimates[0]
            <= estimates[1]
            <= estimates[2]
            <= durations[-1]
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert bisect_right(durations, estimate) >= (quantile - 0.01) * count - 1
            assert bisect_left(durations, estimate) <= (quantile + 0.01) * count + 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = fetch_sorted_rows(
        """SELECT kind,
            CAST(CASE WHEN kind = 'all' THEN (SELECT min(file_date) FROM transfers)
                ELSE date_trunc(kind, file_date) END AS DATE) AS period_start,
            count(*),
            count(DISTINCT nullif(conversation_id, '')),
            count(DISTINCT requesting_practice_ods_code || '>' || sending_practice_ods_code)
        FROM transfers, unnest(['day', 'week', 'month', 'all']) AS kinds(kind)
        GROUP BY kind, period_start""",
        data_dir,
    )
    approx_rows = values(queries.approx_distinct_rollup(spark, data_dir))
    assert [row[:3] for row in approx_rows] == sorted(row[:3] for row in exact_rows)
    for approx_row, exact_row in zip(approx_rows, sorted(exact_rows)):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05)


def test_frequent_senders_include_all_heavy_hitters_and_exclude_rare_senders(
    spark, data_dir
):
    exact_counts = dict(
        fetch_sorted_rows(
            """SELECT sending_practice_asid, count(*) FROM transfers
            WHERE status = 'Technical failure' AND sending_practice_asid IS NOT NULL
            GROUP BY ALL""",
            data_dir,
        )
    )
    total = sum(exact_counts.values())
    approx_rows = values(queries.approx_frequent_failing_senders(spark, data_dir))
    assert {row[0] for row in approx_rows} >= {
        asid for asid, n in exact_counts.items() if n >= 0.002 * total
    }
    for asid, estimate, reported_total in approx_rows:
        assert reported_total == total
        assert exact_counts[asid] >= 0.001 * total >= abs(estimate - exact_counts[asid])


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    value = (
        F.when(id_col % 3 == 0, -1)
        .when(id_col % 150 == 1, -2)
        .when(id_col % 600 == 2, -3)
    )
    df = spark.range(0, 300_000, numPartitions=12).select(
        value.otherwise(id_col).alias("value")
    )
    approx_counts = {
        value: n
        for value, n, _ in find_heavy_hitters(df, "value", share=1 / 150).collect()
    }
    assert approx_counts == {
        -1: pytest.approx(100_000, abs=500),
        -2: pytest.approx(2000, abs=500),
    }


def test_audit_sample_covers_every_stratum_uniformly(spark, data_dir):
    strata = fetch_sorted_rows(
        """SELECT list_sort(list(source_row)) FROM transfers
        WHERE status IN ('Technical failure', 'Unclassified failure')
        GROUP BY sending_supplier, failure_reason""",
        data_dir,
    )
    sample_df = queries.failure_audit_sample(spark, data_dir)
    sampled_rows = {
        row.source_row: (row.stratum_size, row.sample_weight)
        for row in sample_df.collect()
    }
    assert len(sampled_rows) == sample_df.count()
    in_lower_half = []
    for (source_rows,) in strata:
        stratum_size, sample_size = len(source_rows), min(len(source_rows), 20)
        sampled_indices = [
            i for i, source_row in enumerate(source_rows) if source_row in sampled_rows
        ]
        assert [sampled_rows[source_rows[i]] for i in sampled_indices] == [
            (stratum_size, stratum_size / sample_size)
        ] * sample_size
        in_lower_half += [
            i < stratum_size / 2 for i in sampled_indices if stratum_size >= 20
        ]
    assert 0.35 <= sum(in_lower_half) / len(in_lower_half) <= 0.65


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark):
    input_df = spark.range(500).withColumn("stratum", F.col("id") % 3)

    def collect_sample(df, seed):
        return values(stratified_sample(df, ["stratum"], "id", size=5, seed=seed))

    repartitioned_df = input_df.orderBy(F.desc("id")).repartition(7)
    assert (
        collect_sample(input_df, 1)
        == collect_sample(repartitioned_df, 1)
        != collect_sample(input_df, 2)
    )
