"""Queries that run the corpus operators with production settings on the tables in a data directory.

Where an operator's full output is large, the query reports its size and a digest instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handover.llm.bit_votes import to_hex
from handover.llm.frames import null_to_empty, read_table
from handover.llm.main_text import extract_main_text, fit_weights, label_by_markup
from handover.llm.mixing import mix_sources, compute_sampling_rates
from handover.llm.near_duplicates import cluster_near_duplicates
from handover.llm.packing import pack_best_fit
from handover.llm.posting_index import nearest_neighbours
from handover.llm.repeated_passages import find_repeats, bytes_outside_repeats
from handover.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from handover.llm.toxicity import DEFAULT_THRESHOLD, is_held_out, classify_toxicity
from handover.llm.web_archives import read_archives, resolve_revisits, write_archives
from handover.storage.scratch import new_scratch_uri


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's placement."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).drop("copy")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting sources by the square root of their size."""
    documents = read_table(spark, data_dir, "documents")
    return mix_sources(documents, compute_sampling_rates(documents))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_weights(label_by_markup(pages)))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 80% of the labels.

    `predicted` uses a threshold of 0.5, and `rejected` uses the per-language threshold.
    """
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return classify_toxicity(
        read_table(spark, data_dir, "documents"), train_labels
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document stats for removing 50-byte substrings found in earlier documents."""
    removed_bytes = F.aggregate(
        "repeats", F.expr("0L"), lambda acc, span: acc + span.end - span.start
    )
    return find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(bytes_outside_repeats(), 256).alias("kept_sha256"),
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 20 == 0), k=20
    )


def warc_revisits(
    spark: SparkSession, data_dir: str, output_uri: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC archives, then read back each page's record metadata."""
    output_uri = output_uri or new_scratch_uri(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), output_uri)
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    columns = ["page_id", payload_bytes, "payload_digest", "record_type", "record_id"]
    records = read_archives(spark, output_uri).select(*columns)
    return resolve_revisits(records, inherit=["payload_bytes"]).drop("record_id")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the first document in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", to_hex("fingerprint"))
