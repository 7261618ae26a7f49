"""Test collocation mining against brute-force phrase counts. All texts are synthetic."""

import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sliding_windows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted, uses_jobs
from wearcast.llm.collocations import CollocationMiner
from wearcast.llm.prefix_free import build_chunk_dictionary, find_frequent_phrases
from wearcast.llm.queries import top_collocations
from wearcast.llm.queries_sql import TOP_COLLOCATIONS
from wearcast.operators.joins import BROADCAST_SETTING


def random_text(seed):
    rng = random.Random(seed)
    words = [
        "New York City",
        "new",
        "york",
        "of the",
        "the",
        "É",
        "é",
        "a b",
        "x",
        "ab",
        "a b",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", "\r\n", "\x0b", "?!", " ; "]
    return "".join(
        rng.choice(words) + rng.choice(separators) for _ in range(rng.randint(0, 90))
    )


ROWS = [
    (seed, random_text(seed % 50), ("en", None, "und", "")[seed % 4], "web")
    for seed in range(60)
]
ROWS += [(None, text, "en", None) for text in EDGE_CASE_TEXTS * 3]


def reference_counts(rows, max_words, min_count):
    counts = Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, ""] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(ngram)) for ngram in sliding_windows(words, length)
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(rows, miner):
    counts = reference_counts(rows, miner.max_words, miner.min_count)
    results = []
    for (lang, phrase), freq in counts.items():
        words, n = phrase.split(" "), counts[lang, ""]
        containing_counts = [
            count
            for (other_lang, other), count in counts.items()
            if other_lang == lang and other != phrase and f" {phrase} " in f" {other} "
        ]
        if (
            len(words) > 1
            and 100 * max(containing_counts, default=0) < miner.fragment_percent * freq
        ):
            split_counts = [
                (
                    counts[lang, " ".join(words[:pos])],
                    counts[lang, " ".join(words[pos:])],
                )
                for pos in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 1000 * freq * n // (pair[0] * pair[1])
            )
            results.append(
                (lang, phrase, freq, left, right, n, 1000 * freq * n // (left * right))
            )
    results.sort(key=lambda row: (row[0], -row[-1], -row[2], row[1].encode()))
    ranks = Counter()
    return [
        (lang, ranks.update([lang]) or ranks[lang], *rest) for lang, *rest in results
    ]


@pytest.mark.parametrize(
    ("max_words", "min_count", "chunk_words", "max_cells"),
    [(5, 1, 1, 2**20), (5, 3, 3, 1), (7, 2, 10**6, 2**20), (1, 2, 2, 2**20)],
)
def test_phrase_counts_are_exact_for_any_chunk_and_filter_size(
    spark, max_words, min_count, chunk_words, max_cells
):
    actual = find_frequent_phrases(
        documents(spark, ROWS), max_words, min_count, chunk_words, max_cells
    )
    expected = reference_counts(ROWS, max_words, min_count)
    assert collect_sorted(actual) == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_chunk_dictionary_deduplicates_shared_passage_at_any_offset(spark):
    passage = prose(0, 2_000)
    rows = [
        (seed, f"{prose(seed, seed)} {passage} {prose(-seed, 5)}")
        for seed in range(1, 41)
    ]
    chunks = collect_sorted(
        build_chunk_dictionary(documents(spark, rows), 4, 24), "words", "count"
    )
    assert sum(len(words) for words, _ in chunks) < 4 * len(passage)
    assert sum(len(words) for words, count in chunks if count == 40) > len(passage)
    assert not any(
        curr.startswith(prev) for (prev, _), (curr, _) in zip(chunks, chunks[1:])
    )


@pytest.mark.parametrize(("percent", "broadcast_bytes"), [(100, 2**20), (70, 0)])
def test_collocations_match_reference_on_edge_cases(
    scattered, percent, broadcast_bytes
):
    session = scattered.newSession()
    session.conf.set(BROADCAST_SETTING, str(broadcast_bytes))
    miner = CollocationMiner(min_count=3, fragment_percent=percent, chunk_words=4)
    actual = collect_sorted(
        miner.mine(with_conflicting_columns(documents(session, ROWS)))
    )
    assert len(actual) > 200
    assert actual == reference_collocations(ROWS, miner)


def test_scores_stay_exact_beyond_64_bits(spark):
    n = 10**16 - 1
    left = 10**15
    right = 10**13
    freq = 10**12
    rows = [("en", "", n), ("en", "x", left), ("en", "y", right), ("en", "x y", freq)]
    scored = CollocationMiner().score(
        create_df(spark, "lang string, phrase string, count long", rows)
    )
    assert collect_sorted(scored) == [("en", "x y", freq, left, right, n, 999)]


def test_empty_input_yields_no_collocations(spark):
    assert CollocationMiner(max_words=2).mine(documents(spark, [])).count() == 0


@uses_jobs(top_collocations)
def test_top_collocations_match_sql(runs, database):
    assert_same_rows(
        runs[top_collocations], database.sql(TOP_COLLOCATIONS).df(), rtol=0, atol=0
    )
