"""Tests for the generic operators, including brute-force comparisons and skewed keys."""

from collections import Counter
from datetime import date
from itertools import combinations
from math import ceil
from random import Random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from handover import model
from handover.functions.codes import code_set
from handover.operators import aggregates, rows
from handover.operators.code_book import DEFAULT_CODE_BOOK, CodeBook
from handover.operators.itemsets import find_frequent_itemsets
from handover.operators.joins import upsert_groups
from handover.operators.ordering import (
    Descending,
    range_copartition,
    asof_join,
    with_global_rank,
)
from handover.operators.quantiles import compute_exact_percentiles
from handover.operators.shares import with_share
from tests.builders import make_dataframe, transfers, values


@pytest.fixture(params=["standard", "from a table"])
def codes(spark, request):
    if request.param == "standard":
        return DEFAULT_CODE_BOOK
    entries = [
        {"code": c, "description": d} for c, d in model.ERROR_DESCRIPTIONS.items()
    ]
    return CodeBook.from_table(make_dataframe(spark, entries, model.ERROR_CODES_SCHEMA))


def test_code_book_rejects_table_over_row_limit(spark):
    with pytest.raises(ValueError, match="more than 5 rows"):
        CodeBook.from_table(
            spark.range(6).selectExpr("id AS code", "'x' AS description"), 5
        )


def test_default_code_book_descriptions(spark):
    described_df = DEFAULT_CODE_BOOK.describe(spark.range(120).toDF("code")).filter(
        "is_known"
    )
    entries = values(described_df, "code", "description")
    assert "; ".join(f"{code} {description}" for code, description in entries) == (
        "6 Not at surgery; 7 GP2GP disabled; 9 Unexpected EHR; 10 Failed to generate; "
        "11 Failed to integrate; 12 Duplicate EHR; 13 Config issue; 14 Req not LM compliant; "
        "15 ABA suppressed; 17 ABA wrong patient; 18 Req malformed; 19 Unauthorised req; "
        "20 Spine error; 21 Extract malformed; 23 Sender not LM compliant; 24 SDS lookup; "
        "25 Timeout; 26 Filed as attachment; 28 Wrong patient; 29 LM reassembly; "
        "30 LM general failure; 31 Missing LM; 99 Unexpected"
    )


def test_code_lists_become_sorted_distinct_labels(spark, codes):
    cases = [
        (
            [25, 9, 6, 25, None],
            "6 - Not at surgery, 9 - Unexpected EHR, 25 - Timeout",
            False,
        ),
        ([100, 99], "99 - Unexpected, 100 - Unknown error code", True),
        ([None], "", False),
        ([], "", False),
    ]
    records = [{"n": n, "codes": case[0]} for n, case in enumerate(cases)]
    schema = "n int, codes array<long>"

    labelled_df = codes.label(
        make_dataframe(spark, [*records, {"n": 9}], schema), {"codes": "label"}
    )
    assert [label for _, label in values(labelled_df)] == [
        case[1] for case in cases
    ] + [None]

    flagged_df = codes.flag_unlisted(
        make_dataframe(spark, records, schema), code_set(F.col("codes")), "odd"
    )
    assert [has_unknown for _, has_unknown in values(flagged_df, "n", "odd")] == [
        case[2] for case in cases
    ]


def test_describe_handles_known_unknown_and_null_codes(spark, codes):
    described_df = codes.describe(
        make_dataframe(spark, [{"code": 20}, {"code": 1}, {}], "code long")
    )
    assert values(described_df) == [
        (None, None, False),
        (1, "Unknown error code", False),
        (20, "Spine error", True),
    ]


def test_unknown_status_is_neither_failed_nor_received(spark):
    unknown_df = transfers(
        spark, {"status": None}, {"status": "technical failure"}, {"status": ""}
    )
    assert rows.failed(unknown_df).isEmpty() and rows.received(unknown_df).isEmpty()


def test_union_cutoffs_rejects_mismatched_schemas(spark):
    early_df = transfers(spark, {"cutoff_days": 0}, schema=model.EARLY_TRANSFERS_SCHEMA)
    with pytest.raises(AnalysisException):
        rows.union_cutoffs(transfers(spark, {}).drop("status"), early_df)


def test_first_seen_orders_by_file_date_then_source_row_and_keeps_nulls(spark):
    transfers_df = transfers(
        spark,
        {"file_date": date(2024, 1, 2), "requesting_practice_name": "A later day"},
        {"file_date": date(2024, 1, 1), "requesting_practice_name": None},
        {"file_date": date(2024, 1, 1), "requesting_practice_name": "A later row"},
    )
    first_seen_df = aggregates.aggregate_first_seen(
        transfers_df.repartition(3), model.REQUESTER_ODS_CODE, [model.REQUESTER_NAME]
    )
    assert values(first_seen_df) == [("R1", None)]


def test_reports_count_non_null_ids_but_metrics_count_rows(spark):
    transfers_df = transfers(
        spark, {"conversation_id": None}, *[{"conversation_id": "same"}] * 2
    )
    assert values(aggregates.count_by_hour(transfers_df), "total_transfers") == [(2,)]
    assert values(aggregates.compute_failure_metrics(transfers_df)) == [(3, 0, 0.0)]


def test_with_share_groups_null_keys_and_returns_null_for_zero_total(spark):
    counts = [{"key": None, "n": 1}, {"key": None, "n": 3}, {"key": "idle", "n": 0}]
    shares_df = (
        make_dataframe(spark, counts, "key string, n long")
        .transform(with_share, "n", "of_all")
        .transform(with_share, "n", "of_key", within=["key"])
        .transform(with_share, "n", "of_small", among=F.col("n") < 2)
    )
    assert values(shares_df) == [
        (None, 1, 25.0, 25.0, 100.0),
        (None, 3, 75.0, 75.0, None),
        ("idle", 0, 0.0, None, 0.0),
    ]


def test_upsert_groups_replaces_group_with_null_key(spark):
    existing_df = make_dataframe(
        spark, [{"key": None, "n": 1}, {"key": "a", "n": 1}], "key string, n long"
    )
    updates_df = make_dataframe(
        spark, [{"key": None, "n": 2}, {"key": "", "n": 3}], existing_df.schema
    )
    assert values(upsert_groups(existing_df, updates_df, ["key"])) == [
        (None, 2),
        ("", 3),
        ("a", 1),
    ]


def test_global_rank_is_continuous_across_partitions(spark, many_partitions):
    rng = Random(1)
    records = [
        {"n": rng.choice([1, 1, 2, 9]), "k": rng.randrange(40)} for _ in range(400)
    ]
    ranked_df = with_global_rank(
        make_dataframe(spark, records, "n long, k long"), [Descending("n"), "k"]
    )
    sorted_keys = sorted((-record["n"], record["k"]) for record in records)
    assert values(ranked_df) == sorted(
        (-n, k, sorted_keys.index((n, k)) + 1) for n, k in sorted_keys
    )


@pytest.mark.parametrize("candidate_count", [0, 3, 300])
def test_asof_join_finds_nearest_matches_across_partitions(
    spark, many_partitions, candidate_count
):
    rng = Random(2)
    keys = ["hot", "hot", "hot", "a", "z", None]
    probes = [{"key": rng.choice(keys), "at": rng.randrange(500)} for _ in range(400)]
    times = sorted(rng.sample(range(500), candidate_count))
    candidates = [{"key": rng.choice(keys), "at": at} for at in times]

    def find_nearest(probe):
        matching_times = [
            c["at"] for c in candidates if probe["key"] and c["key"] == probe["key"]
        ]
        earlier = max((at for at in matching_times if at <= probe["at"]), default=None)
        later = min((at for at in matching_times if at > probe["at"]), default=None)
        return probe["key"], probe["at"], earlier, later

    dfs = (
        make_dataframe(spark, records, "key string, at long")
        for records in (probes, candidates)
    )
    actual = values(
        asof_join(*dfs, ["key"], ["at"]), "key", "at", "earlier.at", "later.at"
    )
    assert Counter(actual) == Counter(map(find_nearest, probes))


def test_range_copartition_splits_tied_probes_and_drops_unmatched_candidates(spark):
    probes_df = spark.range(4000).selectExpr("'hot' AS key", "5L AS at", "id")
    candidates_df = spark.range(4000).selectExpr(
        "IF(id < 100, 'hot', string(id)) AS key", "id AS at"
    )
    partition_sizes = values(
        range_copartition(probes_df, candidates_df, ["key"], ["at"])
        .groupBy("_slice")
        .count()
    )
    assert len(partition_sizes) == 8 and max(size for _, size in partition_sizes) < 1000
    assert sum(size for _, size in partition_sizes) == 4100


def test_status_flags_require_exact_match_and_propagate_nulls(spark):
    statuses = [
        model.TECHNICAL_FAILURE,
        model.UNCLASSIFIED_FAILURE,
        "technical failure",
        None,
    ]
    flagged_df = rows.with_status_flags(
        transfers(spark, *({"status": status} for status in statuses))
    )
    assert values(
        flagged_df, "source_row", "is_technical_failure", "is_unclassified_failure"
    ) == [
        (0, True, False),
        (1, False, True),
        (2, False, False),
        (3, None, None),
    ]


def test_percentiles_are_exact_for_dense_tied_and_huge_values(spark, many_partitions):
    rng = Random(3)
    groups = {
        "dense": [rng.randrange(1_000_000, 1_030_000) for _ in range(1001)],
        "huge": [2**63 - 1 - offset for offset in range(10)],
        "tied": [0] * 50 + [7] * 50,
        None: [5],
    }
    records = [{"key": key, "v": v} for key, group in groups.items() for v in group]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "top": 100}
    result_df = compute_exact_percentiles(
        make_dataframe(spark, records, "key string, v long"), "key", "v", percentiles
    )
    assert set(values(result_df)) == {
        (
            key,
            len(group),
            *(
                sorted(group)[ceil(p * len(group) / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, group in groups.items()
    }


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(4)
    baskets = Counter(
        tuple(sorted(rng.sample(range(9), rng.randint(1, 5)))) for _ in range(150)
    )
    baskets[tuple(range(100, 145))] = 6
    baskets[tuple(range(5, 70))] = 1
    supports = Counter()
    for basket, count in baskets.items():
        for size in (1, 2, 3):
            supports.update(dict.fromkeys(combinations(basket, size), count))

    records = [
        {"items": list(basket), "count": count} for basket, count in baskets.items()
    ]
    itemsets_df = find_frequent_itemsets(
        make_dataframe(spark, records, "items array<long>, count long"), 6, max_size=3
    )
    assert {tuple(items): n for items, n in itemsets_df.collect()} == {
        items: n for items, n in supports.items() if n >= 6
    }
