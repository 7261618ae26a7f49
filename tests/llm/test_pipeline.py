"""Tests for the corpus pipeline, validating each stage against the previous stage's output."""

from collections import Counter

import pandas as pd
import pytest
import tokenizers
from pyspark.sql.functions import concat, lit, size

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    deduplicate_passages,
    prose,
    simhash_of,
    with_conflicting_columns,
    words_of,
)
from tests.support import load, collect_sorted, uses_jobs
from wearcast.llm import bpe, queries
from wearcast.operators.joins import BROADCAST_SETTING
from wearcast.validation import InputError


@uses_jobs(corpus_pipeline.run, queries.quality_verdicts)
def test_each_stage_produces_expected_output_for_sample_documents(runs, data_dir):
    outputs = [
        runs.written(corpus_pipeline.run, name) for name, _ in corpus_pipeline.STAGES
    ]
    filtered, deduplicated, cleaned, mixed, encoded = outputs
    for docs in outputs[:-1]:
        assert list(docs.columns) == list(load(data_dir, "documents").columns)
    for docs in (cleaned, mixed):
        assert (docs.n_chars == docs.text.str.len()).all()

    assert sorted(filtered.doc_id) == sorted(
        runs[queries.quality_verdicts].query("kept").doc_id
    )
    fingerprints = list(map(simhash_of, filtered.text))
    clusters = list(
        map(str, map(connected_components(fingerprints, 4).get, fingerprints))
    )
    assert sorted(deduplicated.doc_id) == sorted(
        filtered.doc_id.groupby(clusters).min()
    )

    rows = list(zip(deduplicated.doc_id, deduplicated.text))
    expected = dict(zip(deduplicated.doc_id, deduplicate_passages(rows)))
    assert dict(zip(cleaned.doc_id, map(words_of, cleaned.text))) == expected

    words_before, words_after = (
        sum(map(len, map(words_of, docs.text))) for docs in (cleaned, mixed)
    )
    assert abs(words_before - words_after) <= cleaned.source.nunique(dropna=False) / 2
    assert 1 < mixed.doc_id.value_counts().max() <= 3

    tokenizer = tokenizers.Tokenizer.from_file(bpe.vocabulary_path(bpe.WORD_VOCABULARY))
    ids = [tuple(encoding.ids) for encoding in tokenizer.encode_batch(list(mixed.text))]
    assert Counter(zip(encoded.doc_id, map(tuple, encoded.ids))) == Counter(
        zip(mixed.doc_id, ids)
    )


def test_pipeline_handles_edge_case_rows_with_broadcast_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "0")
    passage = prose(0, 60)
    rows = [(n, f"{prose(n, 90)} {passage}", None, None) for n in range(1, 5)]
    rows += [(10 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, prose(7, 80)), *[(20, prose(8, 80))] * 3, (21, prose(8, 80))]
    docs = with_conflicting_columns(documents(session, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    encoded_df = corpus_pipeline.run(session, str(tmp_path), str(tmp_path))
    cleaned_df = session.read.parquet(str(tmp_path / "substring_dedup"))
    assert cleaned_df.columns == docs.columns
    actual = [
        (n, len(words_of(x)), y)
        for n, x, y in collect_sorted(cleaned_df, "doc_id", "text", "n_words")
    ]
    expected_counts = [(None, 80), (1, 150), (2, 90), (3, 90), (4, 90), (20, 80)]
    assert actual == [(*row, "extra") for row in expected_counts]
    assert encoded_df.where(size("ids") > 0).count() == encoded_df.count() > 0


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_produces_empty_output(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    assert pd.read_parquet(tmp_path / "bpe_encoding").empty


def test_interrupted_run_resumes_after_its_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    documents(spark, [(1, "text")]).write.parquet(str(tmp_path / "documents.parquet"))
    calls = []

    def flaky_stage(spark, docs, sf_dir):
        calls.append(len(calls))
        if len(calls) == 4:
            raise ConnectionError
        return docs.withColumn("text", concat("text", lit(f" {calls[-1]}")))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", flaky_stage), ("second", flaky_stage)]
    )
    args = ["--input", str(tmp_path), "--output", str(tmp_path)]
    corpus_pipeline.main(args)
    with pytest.raises(ConnectionError):
        corpus_pipeline.main(args)
    corpus_pipeline.main([*args, "--resume"])
    assert list(pd.read_parquet(tmp_path / "second").text) == ["text 2 4"]
    with pytest.raises(InputError, match="was made from"):
        corpus_pipeline.run(spark, "elsewhere", str(tmp_path), resume=True)
