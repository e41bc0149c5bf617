"""End-to-end tests on a synthetic corpus with toxic text, duplicates and repeated passages."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from handover.llm.tokens import get_tokenizer_path
from handover.storage.scratch import materialize
from tests.llm.corpus import (
    generate_toxic_prose,
    generate_prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    passage = generate_prose(rng, 60)
    clean = {i: generate_prose(rng, 80) for i in range(200)}
    clean |= {
        200: generate_prose(rng, 20_000),
        201: f"{generate_prose(rng, 80)}.{passage}.",
        202: None,
        None: "no id",
    }
    toxic = {i: generate_toxic_prose(rng, 80) for i in range(300, 360)}
    duplicates = {400: clean[0], 401: f"{clean[200]} more", 402: ""}
    overlapping = {500: f"Before <{passage}> after", 501: passage}
    texts = clean | toxic | duplicates | overlapping
    rows = [
        (
            i,
            text,
            rng.choice(["en", None]),
            rng.choice(["web"] * 8 + ["books", None]),
            len(text or ""),
        )
        for i, text in texts.items()
    ]
    labels = [(i, int(i in toxic)) for i in [*range(150), *range(300, 345)]]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = spark.createDataFrame([*rows, rows[5]], DOCUMENTS_SCHEMA)
    docs_df = with_conflicting_columns(
        docs_df, "score", "component_id", "number", "repeats", "copy", "length"
    )
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        results.append(docs_df.collect())
    non_toxic, deduplicated, trimmed, mixed, chunks = results

    assert {row.doc_id for row in non_toxic} == texts.keys() - toxic.keys()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*clean, *overlapping]
    )
    assert {row.doc_id: row.text for row in trimmed} == clean | {500: "Before <> after"}
    assert all(row.n_chars == len(row.text) for row in trimmed if row.text)
    assert set(mixed) < set(trimmed) and len(set(mixed)) < len(mixed)
    assert {value for row in mixed for value in row[5:]} == {"mine"}

    token_ids = defaultdict(bytes)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids[chunk.doc_id, chunk.copy] += chunk.ids
    decoded = [
        (i, tokenizer.decode(np.frombuffer(raw, "<u4")[:-1]))
        for (i, _), raw in token_ids.items()
    ]
    assert Counter(decoded) == Counter((row.doc_id, row.text or "") for row in mixed)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_corpus_without_text_returns_no_sequences(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
