"""Toxicity scoring with a convolutional classifier and per-language rejection thresholds.

The classifier is fitted on a bounded sample of labelled documents. Every document is then scored
on its full text alone, and the thresholds are calibrated on all labelled documents.
"""

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.llm.arrays import split_batches_by_bytes
from handover.llm.frames import (
    bounded_sample,
    skew_safe_left_join,
    null_to_empty,
    limit_sample_bytes,
)
from handover.llm.text_cnn import TextCnn, train_cnn
from handover.storage.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_NUM_FOLDS = 5
_SCORE_STEPS = 50
_BYTES_PER_BATCH = 2 << 20


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(0)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 3000,
    bytes_per_label: int = 8 << 20,
) -> TextCnn:
    """Fit the classifier on a sample of the documents that `labels` marks as `toxic` 0 or 1.

    Collects at most `rows_per_label` full texts and `bytes_per_label` bytes per label, and drops
    exact duplicates. The model's bias is corrected for the labels' different sampling rates.
    """
    matched_labels = materialize(
        _clean_labels(labels).join(documents, "doc_id", "left_semi")
    )
    label_counts = {0: 0, 1: 0} | dict(
        matched_labels.groupBy("toxic").count().collect()
    )
    non_toxic_sample, toxic_sample = (
        bounded_sample(
            matched_labels.filter(F.col("toxic") == label),
            "doc_id",
            rows_per_label,
            total,
        )
        for label, total in label_counts.items()
    )
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    sampled_texts = materialize(
        texts.join(F.broadcast(non_toxic_sample.union(toxic_sample)), "doc_id")
    )
    samples = []
    for label in label_counts:
        label_texts = sampled_texts.filter(F.col("toxic") == label)
        sample = limit_sample_bytes(label_texts, "doc_id", "text", bytes_per_label)
        samples.append(sample.toArrow()["text"].unique().sort())
    sample_sizes = [len(sample) for sample in samples]
    model = train_cnn(pa.concat_arrays(samples), np.repeat([0, 1], sample_sizes))
    if all(sample_sizes):
        model.bias += log(label_counts[1] / label_counts[0]) - log(
            sample_sizes[1] / sample_sizes[0]
        )
    return model


def with_scores(documents: DataFrame, model: TextCnn) -> DataFrame:
    """Add or replace the `score` column, from 0 to 1. Null text is scored as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = split_batches_by_bytes(
                [pa.record_batch({"text": texts})], "text", _BYTES_PER_BATCH
            )
            yield pa.array(
                np.concatenate([model.score(chunk["text"]) for chunk in chunks])
            )

    return documents.withColumn("score", score("text"))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, regularization: float = 10.0
) -> DataFrame:
    """Return the `threshold` per `lang` that misclassifies the fewest labelled documents.

    A threshold at distance d from 0.5 incurs a penalty of `regularization` * d errors, which breaks
    ties and keeps languages with few labels near the default. A null `lang` forms its own group.
    """
    score_bin = F.floor(F.col("score") * _SCORE_STEPS).alias("step")
    is_toxic = F.col("toxic") == 1
    labelled = scored.select("doc_id", "lang", score_bin).join(
        _clean_labels(labels), "doc_id"
    )
    cutoffs = F.explode(F.sequence(F.lit(1), F.lit(_SCORE_STEPS - 1)))
    candidates = (
        labelled.groupBy("lang", "step", "toxic").count().withColumn("cut", cutoffs)
    )
    misclassified = F.when(
        (F.col("step") >= F.col("cut")) != is_toxic, F.col("count")
    ).otherwise(0)
    error_counts = candidates.groupBy("lang", "cut").agg(
        F.sum(misclassified).alias("errors")
    )
    threshold = F.col("cut") / _SCORE_STEPS
    cost = F.col("errors") + regularization * F.abs(threshold - DEFAULT_THRESHOLD)
    return error_counts.groupBy("lang").agg(
        F.min_by(threshold, F.struct(cost, "cut")).alias("threshold")
    )


def classify_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `score`, per-language `threshold` and `rejected` flag.

    Labels other than 0 and 1 are ignored, and a document with both counts as toxic. If there are no
    toxic labels, nothing is rejected. Languages without labels use the default threshold. Duplicate
    rows and null ids are scored as usual, and other columns are ignored.
    """
    model = fit_classifier(documents, labels)
    scored = materialize(
        with_scores(documents, model).select("doc_id", "lang", "score")
    )
    with_thresholds = skew_safe_left_join(
        scored, calibrate_thresholds(scored, labels), "lang", "doc_id"
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return with_thresholds.withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter(F.col("toxic").isin(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
