"""Preprocessing pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the output of the previous stage and the data directory. All
stages except the last preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handover.llm.frames import all_columns, read_table, unique_column_name
from handover.llm.mixing import mix_sources, compute_sampling_rates
from handover.llm.near_duplicates import cluster_near_duplicates
from handover.llm.packing import pack_best_fit
from handover.llm.repeated_passages import remove_repeats
from handover.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from handover.llm.toxicity import is_held_out, classify_toxicity
from handover.operators.joins import null_safe_join
from handover.storage.scratch import materialize_and_clean_up, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Rows with the same `doc_id`, including null, are kept or dropped together.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return _exclude_documents(docs, classify_toxicity(docs, labels).filter("rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, from the document with the smallest `doc_id`."""
    clusters = cluster_near_duplicates(docs, shingle_words=3, max_distance=2)
    # A struct makes the join key null-safe and lets the join and the window share one shuffle.
    key_col = unique_column_name(docs, "key")
    row_num_col = unique_column_name(docs, "number")
    duplicates = clusters.filter("doc_id IS DISTINCT FROM component_id")
    duplicates = materialize(duplicates.select(F.struct("doc_id").alias(key_col)))
    canonical_docs = docs.withColumn(key_col, F.struct("doc_id")).join(
        duplicates, key_col, "left_anti"
    )
    id_window = Window.partitionBy(key_col).orderBy("text", "lang", "source")
    ranked = canonical_docs.withColumn(row_num_col, F.row_number().over(id_window))
    return ranked.filter(F.col(row_num_col) == 1).drop(key_col, row_num_col)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, and update `n_chars`.

    Documents that become empty are dropped. Documents that were already null or empty are kept.
    """
    return remove_repeats(docs, min_bytes=50).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources_by_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample a shuffled epoch, weighting each source by the square root of its size.

    Upsampled copies keep their original `doc_id`.
    """
    nested_docs = docs.select(
        "doc_id", "text", "source", F.struct(*all_columns(docs)).alias("document")
    )
    return mix_sources(
        nested_docs, compute_sampling_rates(docs, temperature=2.0)
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with their token IDs, into 2,048-token sequences."""
    packed = pack_best_fit(
        tokenize_into_pieces(docs, get_tokenizer_path(), max_tokens=2048), capacity=2048
    )
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources_by_weight),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return null_safe_join(
        docs, materialize(excluded_docs.select("doc_id")), ["doc_id"], "left_anti"
    )
