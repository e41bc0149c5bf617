"""Error code analysis: frequencies, co-occurrence and newly observed codes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handover.functions.codes import all_codes
from handover.functions.outcomes import is_technical_failure
from handover.functions.ratios import percent
from handover.model import PATHWAY_COLUMNS, SENDER_ODS_CODE
from handover.operators.code_book import CodeBook
from handover.operators.itemsets import (
    generate_association_rules,
    find_frequent_itemsets,
)
from handover.operators.joins import null_safe_join
from handover.operators.rows import unpivot_error_stages, filter_technical_failures
from handover.operators.shares import global_aggregate
from handover.storage.scratch import materialize


def code_frequencies(transfers: DataFrame, codes: CodeBook) -> DataFrame:
    """Count occurrences and transfers per stage and code, and flag codes found in the code book."""
    exploded_codes = unpivot_error_stages(transfers, "file_date", "status").select(
        "*", F.posexplode("codes").alias("index", "code")
    )
    # Count each transfer once per code, using the code's first occurrence in the array.
    is_first = F.array_position("codes", F.col("code")) == F.col("index") + 1
    counts = (
        exploded_codes.filter(F.isnotnull("code"))
        .groupBy("stage", "code")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first).alias("transfer_count"),
            F.count_if(is_first & is_technical_failure()).alias("technical_failures"),
            F.min("file_date").alias("first_seen"),
        )
    )
    total_failures = global_aggregate(
        filter_technical_failures(transfers), F.count("*")
    )
    return codes.describe(counts).select(
        "stage",
        "code",
        "description",
        "is_known",
        "occurrences",
        "transfer_count",
        "technical_failures",
        percent("technical_failures", total_failures).alias(
            "pct_of_technical_failures"
        ),
        "first_seen",
    )


def code_association_rules(
    transfers: DataFrame, support_divisor: int = 1000, max_size: int = 3
) -> DataFrame:
    """Mine association rules between error codes, such as {29, 30} -> 31, with confidence and lift.

    An itemset must occur at least twice, and in at least 1 / `support_divisor` of the transfers
    that have an error code.
    """
    baskets = materialize(transfers.groupBy(all_codes().alias("items")).count())
    baskets = baskets.filter(F.array_size("items") > 0)
    total = baskets.agg(F.sum("count")).first()[0] or 0
    min_support = max(2, (total + support_divisor - 1) // support_divisor)
    rules = generate_association_rules(
        find_frequent_itemsets(baskets, min_support, max_size), total
    )
    antecedent_str = F.array_join(F.col("antecedent").cast("array<string>"), ",")
    return rules.withColumn("antecedent", antecedent_str)


def top_failure_causes(
    transfers: DataFrame, codes: CodeBook, top_n: int = 5
) -> DataFrame:
    """Each pathway's commonest causes of technical failure, ties included.

    Rank and cumulative share depend only on a cause's count, so they are worked out per distinct
    count. A pathway with n failures has fewer than the square root of 2n of those.
    """
    causes = materialize(
        filter_technical_failures(transfers)
        .groupBy(*PATHWAY_COLUMNS, "failure_reason", all_codes().alias("codes"))
        .agg(F.count("*").alias("failures"))
    )
    pathway_window = Window.partitionBy(*PATHWAY_COLUMNS)
    rank_window = pathway_window.orderBy(F.desc("failures"))
    tie_count = F.col("count")
    failures = F.col("failures")
    total = F.sum(tie_count * failures).over(pathway_window)
    ranks = (
        causes.groupBy(*PATHWAY_COLUMNS, "failures")
        .count()
        .select(
            *PATHWAY_COLUMNS,
            "failures",
            (F.sum(tie_count).over(rank_window) - tie_count + 1).alias("cause_rank"),
            percent(failures, total).alias("pct_of_pathway_failures"),
            percent(F.sum(tie_count * failures).over(rank_window), total).alias(
                "cumulative_pct"
            ),
        )
        .filter(F.col("cause_rank") <= top_n)
        .withColumn("cause_rank", F.col("cause_rank").cast("int"))
    )
    top_causes = null_safe_join(causes, ranks, [*PATHWAY_COLUMNS, "failures"])
    return codes.label_sets(top_causes, {"codes": "all_errors"})


def find_new_codes(
    transfers: DataFrame, codes: CodeBook, lookback_days: int = 14
) -> DataFrame:
    """Find codes first seen on a pathway within the last `lookback_days` of the data.

    A new code can indicate a faulty release.
    """
    exploded_codes = transfers.withColumn("code", F.explode(all_codes()))
    code_stats = exploded_codes.groupBy(*PATHWAY_COLUMNS, "code").agg(
        F.min("file_date").alias("first_seen"),
        F.count("*").alias("transfer_count"),
        F.count_distinct(SENDER_ODS_CODE).alias("sending_practices"),
    )
    age_days = F.date_diff(
        global_aggregate(transfers, F.max("file_date")), "first_seen"
    )
    return codes.describe(code_stats.filter(age_days < lookback_days)).select(
        *PATHWAY_COLUMNS,
        "code",
        "description",
        "first_seen",
        "transfer_count",
        "sending_practices",
    )
