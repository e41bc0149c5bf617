"""Tests for source mixing by Poisson sampling: quantiles, source proportions and output order."""

from collections import Counter
from itertools import accumulate, count
from math import exp, lgamma, log

import pytest
from pyspark.sql import functions as F

from handover.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus(spark):
    source_expr = (
        "CASE WHEN id < 16000 THEN 'web' WHEN id < 19000 THEN 'books' END AS source"
    )
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'ten bytes.' AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf(spark):
    def reference_quantile(probability, mean):
        pmf = (exp(k * log(mean) - mean - lgamma(k + 1)) for k in count())
        candidates = (k for k, cdf in enumerate(accumulate(pmf)) if cdf >= probability)
        return next(candidates) if mean else 0

    cases = [
        (p, mean)
        for p in (1e-9, 0.1, 0.5, 0.93, 1 - 1e-7)
        for mean in (0.0, 0.01, 1.0, 7.5, 3000.0)
    ]
    df = spark.createDataFrame(cases, "chance double, mean double")
    actual = df.select(poisson_quantile(df.chance, F.col("mean"))).collect()
    assert [k for (k,) in actual] == [reference_quantile(*case) for case in cases]


def test_sources_match_target_weights_with_poisson_copy_counts(corpus):
    rates_df = compute_sampling_rates(
        corpus, {"web": 2, "books": 1, None: 1, "absent": 9}, epochs=2
    )
    expected_rates = {"web": 1.25, "books": 10 / 3, None: 10}
    assert {row.source: row.rate for row in rates_df.collect()} == pytest.approx(
        expected_rates
    )

    rows = mix_sources(corpus, rates_df).collect()
    expected_counts = {"web": 20_000, "books": 10_000, None: 10_000}
    assert Counter(row.source for row in rows) == pytest.approx(
        expected_counts, rel=0.04
    )
    copy_histogram = Counter(
        Counter(row.doc_id for row in rows if row.source == "web").values()
    )
    for k in (1, 2, 3):
        assert copy_histogram[k] == pytest.approx(
            16_000 * 1.25**k * exp(-1.25 - lgamma(k + 1)), rel=0.08
        )
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)


def test_temperature_flattens_source_distribution(corpus):
    baseline_rates = compute_sampling_rates(corpus, temperature=1).collect()
    assert [row.rate for row in baseline_rates] == pytest.approx([1] * 3)
    weights = {
        row.source: row.weight for row in compute_sampling_rates(corpus).collect()
    }
    assert weights["web"] == pytest.approx(4 * weights[None])


def test_output_order_is_global_and_deterministic(corpus, request):
    rates_df = compute_sampling_rates(corpus, epochs=0.1)
    rows = mix_sources(corpus, rates_df).collect()
    assert rows == sorted(rows, key=lambda row: row.shuffle_key)
    assert len({row.source for row in rows[:60]}) == 3
    assert rows != mix_sources(corpus, rates_df, seed=1).collect()
    request.getfixturevalue("no_broadcasts")
    assert rows == mix_sources(corpus.repartition(3), rates_df).collect()


def test_null_id_documents_are_sampled_independently_and_evenly_partitioned(spark):
    columns = "bigint(NULL) AS doc_id", "concat('text ', id) AS text", "'web' AS source"
    null_id_df = spark.range(8000).selectExpr(*columns)
    mixed_df = mix_sources(null_id_df, compute_sampling_rates(null_id_df))
    rows = mixed_df.select("text", F.spark_partition_id().alias("task")).collect()
    assert len({row.text for row in rows}) == pytest.approx(
        8000 * (1 - exp(-1)), rel=0.04
    )
    assert Counter(row.task for row in rows) == pytest.approx(
        dict.fromkeys(range(8), 1000), 0.15
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = "x" * 1_000_000
    rows = [
        (1, long_text, "a"),
        (2, None, "a"),
        (2, None, "a"),
        (None, "", "a"),
        (3, "", "blank"),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame([*rows, (4, "y", "b")], SCHEMA), "rate", "copies", "copy"
    )
    mixed_rows = mix_sources(
        df, compute_sampling_rates(df, {"a": 1, "blank": 1}, epochs=12)
    ).collect()
    copy_counts = Counter(row[:3] for row in mixed_rows)
    assert set(copy_counts) == set(rows[:4]) and copy_counts[2, None, "a"] % 2 == 0
    assert {(row.rate, row.copies) for row in mixed_rows} == {("mine", "mine")}


def test_empty_input_returns_no_rows_and_negative_weights_raise(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert mix_sources(empty_df, compute_sampling_rates(empty_df, {})).collect() == []
    with pytest.raises(ValueError):
        compute_sampling_rates(empty_df, {"a": -1})
