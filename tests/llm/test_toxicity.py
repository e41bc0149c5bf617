"""Tests for the toxicity classifier: numerical correctness, held-out accuracy and thresholds."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from handover.llm import text_cnn
from handover.llm.hashed_words import hash_words
from handover.llm.queries import toxicity_scores
from handover.llm.toxicity import calibrate_thresholds, classify_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_toxic_prose,
    generate_prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(4)
    labels = np.array([rng.random() < 0.2 for _ in range(500)], int)
    return [
        (generate_toxic_prose if label else generate_prose)(rng, rng.randint(5, 80))
        for label in labels
    ], labels


@pytest.fixture(scope="module")
def model(examples):
    return text_cnn.train_cnn(pa.array(examples[0]), examples[1])


def test_word_hashing_ignores_case_and_punctuation_and_shares_stems():
    hashed = hash_words(pa.array(["«École»—école", None, "ÉCOLES", "b"]))
    assert hashed.offsets.tolist() == [0, 2, 2, 3, 4]
    first, second, plural, _ = hashed.hashes[hashed.words]
    assert (
        (first == second).all() and first[0] != plural[0] and first[1] == plural[1] >= 0
    )


def test_gradients_match_finite_differences(examples):
    texts = pa.array(examples[0][:40])
    labels = examples[1][:40]
    model = text_cnn.train_cnn(texts, labels, steps=20)
    hashed = hash_words(texts)
    words, bounds = text_cnn._pad_texts(hashed, np.arange(40), 3)
    rows = model.embedding_rows(hashed.hashes)[words]
    dense_grads, sparse_indices, sparse_grads = text_cnn._compute_gradients(
        model, rows, bounds, labels
    )
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, sparse_indices, sparse_grads)
    parameters = [
        model.filters,
        model.filter_bias,
        model.weights,
        model.bias,
        model.embeddings,
    ]
    for parameter, gradient in zip(
        parameters, [*dense_grads, embedding_grads], strict=True
    ):
        index, losses = np.abs(gradient).argmax(), []
        for step in (1e-5, -2e-5, 1e-5):
            parameter.flat[index] += step
            losses.append(-np.log(np.abs(1 - labels - model.score(texts))).mean())
        assert (losses[0] - losses[1]) / 2e-5 == pytest.approx(
            gradient.flat[index], rel=0.01
        )


def test_score_covers_full_text_and_is_independent_of_batch(model):
    rng = random.Random(5)
    long_text = generate_prose(rng, 50_000)
    toxic_text = generate_toxic_prose(rng, 3)
    texts = [
        long_text,
        toxic_text,
        None,
        "",
        f"{long_text} {toxic_text}",
        *EDGE_CASE_TEXTS,
    ]
    scores = model.score(pa.array(texts))
    assert np.flatnonzero(scores >= 0.5).tolist() == [1, 4] and scores[2] == scores[3]
    assert scores.tolist() == [
        model.score(pa.array([text], pa.string()))[0] for text in texts
    ]


def test_k_max_pooling_keeps_top_distinct_activations_per_segment():
    activations = np.array([[1.0, 5, 5, 3, 2, 7, 7], [0, -1, -2, -3, 4, 1, 2]])
    assert text_cnn._k_max_pool(activations, np.array([0, 5]), ranks=3).tolist() == [
        [[5, 3, 2], [4, 0, -1]],
        [[7, -np.inf, -np.inf], [2, 1, -np.inf]],
    ]


def test_scores_are_independent_of_window_batch_size(model, examples, monkeypatch):
    texts = pa.array([*examples[0][:40], *EDGE_CASE_TEXTS])
    expected = model.score(texts)
    monkeypatch.setattr(text_cnn, "_WINDOWS_AT_ONCE", 7)
    assert model.score(texts) == pytest.approx(expected, abs=1e-9)
    assert model.score(texts[:0]).tolist() == []


def test_model_distinguishes_one_toxic_word_from_several():
    rng = random.Random(7)
    toxic_words = [
        f"grumx{letter}" for letter in "abcdefghij"
    ]  # Synthetic test vocabulary.

    def make_text(toxic_count):
        words = generate_prose(rng, 40).split() + rng.sample(toxic_words, toxic_count)
        return " ".join(rng.sample(words, len(words)))

    toxic_counts = np.array(rng.choices([0, 1, 4], k=600))
    texts = pa.array(map(make_text, toxic_counts.tolist()))
    labels = (toxic_counts > 1).astype(int)
    model = text_cnn.train_cnn(texts[:400], labels[:400])
    assert ((model.score(texts[400:]) >= 0.5) == labels[400:]).all()


def test_held_out_labels_and_language_do_not_leak_into_scores(
    spark, examples, tmp_path
):
    texts, labels = examples
    held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(texts))]
    results = []
    for lang, flip in (("en", False), ("fr", True)):
        label_rows = [
            (i, int(label ^ (flip and held_out[i]))) for i, label in enumerate(labels)
        ]
        spark.createDataFrame(label_rows, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{lang}/labels.parquet"
        )
        documents_df = spark.createDataFrame(
            [(i, text, lang) for i, text in enumerate(texts)], DOCUMENTS_SCHEMA
        )
        documents_df.write.parquet(f"{tmp_path}/{lang}/documents.parquet")
        results.append(sorted(toxicity_scores(spark, f"{tmp_path}/{lang}").collect()))
    assert results[0] == results[1]
    assert [(row.held_out, row.predicted) for row in results[0]] == list(
        zip(held_out, labels)
    )


def test_held_out_recall_and_precision_on_sample_corpus(spark, large_data):
    labels_df = spark.read.parquet(f"{large_data}/labels.parquet")
    rows = (
        toxicity_scores(spark, large_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    samples = [
        ("en", 0.1, 0),
        ("en", 0.9, 1),
        ("de", 0.1, 0),
        ("de", 0.31, 1),
        (None, 0.79, 0),
    ] * 20
    rows = [(i, *sample) for i, sample in enumerate([*samples, ("rare", 0.05, 1)])]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, toxic int"
    )
    thresholds = dict(calibrate_thresholds(scored_df, scored_df).collect())
    assert thresholds == {"en": 0.5, "de": 0.3, None: 0.8, "rare": 0.5}


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (1, 0), (2, None), (3, 7), (None, 1), (99, 1)]]
)
def test_edge_case_rows_are_scored_and_not_rejected_without_toxic_labels(spark, labels):
    rows = [
        *((i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (1, "", None),
        (None, "x", "en"),
    ]
    documents_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score", "toxic", "threshold"
    )
    classified = classify_toxicity(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    ).collect()
    assert len(classified) == len(rows)
    assert all(
        0 <= row.score < row.threshold == 0.5 and not row.rejected for row in classified
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    labels_df = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert classify_toxicity(empty_df, labels_df).collect() == []
