"""Size-bounded frequent itemset mining and association rules.

MLlib's FP-growth has no limit on itemset size, so two identical baskets of 40 items would produce
2^40 itemsets. This implementation extends itemsets one item at a time and stops at `max_size`.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handover.storage.scratch import materialize


def find_frequent_itemsets(
    baskets: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return the frequent itemsets as sorted `items` arrays with their `support`.

    `baskets` must have an `items` column of sorted, distinct items and a `count` column.

    An itemset is only extended with items that were frequent together with its prefix, so
    infrequent items and pairs in large baskets are pruned before the candidate count explodes.
    """
    # Each row represents `count` baskets that contain `prefix`, followed by the items in `rest`.
    branches = baskets.select(
        F.slice("items", 1, 0).alias("prefix"), F.col("items").alias("rest"), "count"
    )
    itemsets_by_size = []
    for size in range(1, max_size + 1):
        if size < max_size:
            branches = materialize(
                branches.withColumn("branch", F.monotonically_increasing_id())
            )
        candidates = branches.withColumn("item", F.explode("rest")).withColumn(
            "items", F.array_append("prefix", F.col("item"))
        )
        support_counts = candidates.groupBy("items").agg(
            F.sum("count").alias("support")
        )
        itemsets_by_size.append(
            materialize(support_counts.filter(F.col("support") >= min_support))
        )
        if size < max_size:
            branches = _expand_branches(
                candidates.join(itemsets_by_size[-1], "items", "left_semi")
            )
    return reduce(DataFrame.unionByName, itemsets_by_size)


def generate_association_rules(itemsets: DataFrame, basket_count: int) -> DataFrame:
    """Generate one rule per item (the `consequent`) of each frequent itemset of size 2 or more."""
    rules = (
        itemsets.filter(F.array_size("items") > 1)
        .withColumn("consequent", F.explode("items"))
        .withColumn("antecedent", F.array_except("items", F.array("consequent")))
    )
    antecedents = itemsets.toDF("antecedent", "antecedent_support")
    singletons = itemsets.filter(F.array_size("items") == 1).select(
        F.get("items", 0), "support"
    )
    confidence = F.col("support") / F.col("antecedent_support")
    return (
        rules.join(antecedents, "antecedent")
        .join(singletons.toDF("consequent", "consequent_support"), "consequent")
        .select(
            "antecedent",
            "consequent",
            F.col("support").alias("support_count"),
            confidence.alias("confidence"),
            (confidence * basket_count / F.col("consequent_support")).alias("lift"),
        )
    )


def _expand_branches(frequent_candidates: DataFrame) -> DataFrame:
    """Build the branches for the next itemset size, merging duplicates.

    Each `collect_list` group is a subset of a single basket, which bounds its size.
    """
    pruned_df = frequent_candidates.groupBy("branch", "prefix", "count").agg(
        F.sort_array(F.collect_list("item")).alias("rest")
    )
    expanded_df = pruned_df.select(
        "*", F.posexplode("rest").alias("index", "item")
    ).select(
        F.array_append("prefix", F.col("item")).alias("prefix"),
        F.slice("rest", F.col("index") + 2, F.array_size("rest")).alias("rest"),
        "count",
    )
    extendable_df = expanded_df.filter(F.array_size("rest") > 0)
    return extendable_df.groupBy("prefix", "rest").agg(F.sum("count").alias("count"))
