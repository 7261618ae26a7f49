"""Tests for passage deduplication against an exact reference, and count-min sketch guarantees."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    deduplicate_passages,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, collect_sorted, uses_jobs
from wearcast.llm import packing, queries, queries_sql
from wearcast.llm.count_min import PARTS_SCHEMA, CountMinSketch
from wearcast.llm.substrings import remove_repeated_passages


def corpus():
    passage, rng = prose(0, 60), random.Random(0)
    texts = [f"{prose(n, 30)} {passage} {prose(-n - 999, n)}" for n in range(1, 30)]
    texts += [prose(n // 3, 40) for n in range(300, 360)] + EDGE_CASE_TEXTS * 2
    texts += [
        passage.replace(" ", "\t \n"),
        passage.upper(),
        " ".join(words_of(passage)[:12]),
    ]
    texts += [" ".join(rng.choices("ab", k=200)) for _ in range(10)]
    texts += [
        " ".join([f"same-beginning-{middle}-and-same-ending"] * 13) for middle in "xyx"
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return rows + [
        (None, passage),
        *[(None, prose(7, 99))] * 2,
        *[(-(2**63), prose(8, 50))] * 2,
    ]


@pytest.mark.parametrize(
    "counters, block_bytes", [(8, 2_000), (0.01, 2_000), (8, 2**22)]
)
def test_removal_is_exact_for_any_sketch_and_block_size(spark, counters, block_bytes):
    rows = corpus()
    cleaned_df = remove_repeated_passages(
        documents(spark, rows), counters_per_window=counters, block_bytes=block_bytes
    )
    actual = [
        (r.doc_id, r.n_words, r.n_removed, *words_of(r.text))
        for r in cleaned_df.collect()
    ]
    expected = [
        (
            doc_id,
            len(words_of(text)),
            len(words_of(text)) - len(retained_words),
            *retained_words,
        )
        for (doc_id, text), retained_words in zip(rows, deduplicate_passages(rows))
    ]
    assert Counter(actual) == Counter(expected)


def test_reports_removed_spans_and_preserves_spacing_and_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x  y a b c\nz a\tb c w "),
        (3, "a b c"),
        (4, None),
        (5, " q "),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_repeated_passages(docs, window_words=3)
    assert sorted(cleaned_df.columns) == sorted([*docs.columns, "removed_spans"])
    assert collect_sorted(
        cleaned_df, "doc_id", "text", "n_removed", "removed_spans", "block"
    ) == [
        (1, "a b c", 0, [], "extra"),
        (2, "x  y\nz w", 6, [(2, 5), (6, 9)], "extra"),
        (3, "", 3, [(0, 3)], "extra"),
        (4, None, 0, [], "extra"),
        (5, " q ", 0, [], "extra"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_input_without_full_windows_is_unchanged(spark, rows):
    assert (
        collect_sorted(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_merged_sketch_has_no_false_negatives_and_few_false_positives(spark):
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 400_000, 10_000).astype(np.uint64) for _ in range(4)]
    sketch = CountMinSketch.sized(depth=2, min_width=8 * 40_000, min_shards=6)
    parts = [
        part
        for block, items in enumerate(blocks)
        for part in sketch.parts(block, items)
    ]
    merged = sketch.merge(
        spark.createDataFrame(pa.Table.from_batches(parts), PARTS_SCHEMA)
    ).toArrow()
    counts = np.bincount(np.concatenate(blocks).astype(int))
    for block, items in enumerate(blocks):
        flagged = np.zeros(len(items), bool)
        block_results = merged.filter(merged["block"].to_numpy() == block)
        flagged[sketch.may_repeat(items, block_results)] = True
        assert (
            flagged[counts[items] > 1].all()
            and flagged[counts[items] == 1].mean() < 0.02
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2**28 - 1), min_size=1).map(sorted), min_size=1)
)
def test_packed_integers_and_flags_round_trip(sorted_runs):
    values = np.concatenate(sorted_runs)
    sizes = np.array([*map(len, sorted_runs)])
    assert (
        packing.unpack_ascending(packing.pack_ascending(values, sizes), sizes) == values
    ).all()
    is_odd = values % 2 == 1
    assert (
        packing.unpack_flags(packing.pack_flags(is_odd, sizes), sizes) == is_odd
    ).all()


@uses_jobs(queries.repeated_passages)
def test_sample_documents_match_sql_reference(runs, database):
    expected = database.sql(queries_sql.REPEATED_PASSAGES).df()
    assert_same_rows(runs[queries.repeated_passages], expected)
