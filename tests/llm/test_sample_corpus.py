"""Tests for the built-in corpus queries on the sample tables."""

import re
from collections import Counter
from html import unescape

import pyarrow.parquet as pq
import pytest

from handover.llm import queries


def test_extracts_article_text_from_every_sample_page(spark, medium_data):
    expected = {}
    for page in pq.read_table(f"{medium_data}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = re.split("</?(?:h1|p|br)>", article.replace("<b>", ""))
        lines = (" ".join(unescape(block).split()) for block in blocks)
        expected[page["page_id"]] = "\n".join(filter(None, lines))
    result_df = queries.html_extraction(spark, medium_data).select("page_id", "text")
    assert dict(result_df.collect()) == expected


def test_one_epoch_approximately_preserves_source_counts(spark, large_data):
    source_counts = Counter(
        pq.read_table(f"{large_data}/documents.parquet")["source"].to_pylist()
    )
    mixed_counts_df = queries.source_mixing(spark, large_data).groupBy("source").count()
    assert dict(mixed_counts_df.collect()) == pytest.approx(source_counts, rel=0.2)


@pytest.mark.parametrize(
    "query",
    [queries.best_fit_packing, queries.source_mixing, queries.approximate_neighbours],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, medium_data, query):
    result_df = query(spark, medium_data)
    expected = sorted(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected
