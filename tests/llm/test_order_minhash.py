"""Tests for Order MinHash: agreement with a sort-based reference and sensitivity to edits."""

import math
import random
from collections import Counter
from itertools import batched

import xxhash
from pyspark.sql.functions import col, expr, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sliding_windows,
    with_conflicting_columns,
    words_of,
)
from tests.support import create_df, collect_sorted
from wearcast.llm.order_minhash import (
    CHARACTERS,
    OrderMinHash,
    signature_similarity,
    to_hex,
)
from wearcast.llm.revisions import compare_revisions
from wearcast.llm.text import WORD


def spark_hash(*parts):
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value


def reference_signature(text, hasher):
    words = [word.encode() for word in words_of(text)]
    kmers = [spark_hash(*kmer) for kmer in sliding_windows(words, hasher.k) or [words]]
    occurrences, ranks = Counter(), []
    for kmer in (kmer >> 28 << 28 for kmer in kmers):
        occurrence_key = (kmer ^ hasher.seed).to_bytes(8, "little"), occurrences[
            kmer
        ].to_bytes(4, "little")
        ranks.append(spark_hash(*occurrence_key) >> 28 << 28)
        occurrences[kmer] += 1
    entries = []
    for order in range(hasher.n_orders):
        origin = order * (2**64 // hasher.n_orders) - 2**63
        by_rank = sorted(
            range(len(kmers)), key=lambda pos: (ranks[pos] - origin) % 2**64
        )
        selected = (
            kmers[pos].to_bytes(8, "little")
            for pos in sorted(by_rank[: hasher.tuple_size])
        )
        entries.append(f"{spark_hash(*selected) >> 32:08x}")
    return "".join(entries)


def compute_similarities(spark, hasher, original, candidates):
    df = create_df(spark, "n int, text string", enumerate(candidates))
    similarity = signature_similarity(
        hasher.signature("text"), hasher.signature(lit(original))
    )
    return [value for _, value in collect_sorted(df.select("n", similarity))]


def test_signatures_match_sort_based_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e f",
        "a b " * 40,
        *(prose(n, 3**n) for n in range(8)),
    ]
    docs = documents(spark, enumerate(texts))
    for hasher in (
        OrderMinHash(token_pattern=WORD),
        OrderMinHash(2, 3, 10, WORD, seed=7),
    ):
        actual = collect_sorted(docs, "doc_id", to_hex(hasher.signature("text")))
        assert actual == [
            (n, reference_signature(text, hasher)) for n, text in enumerate(texts)
        ]


def test_similarity_decreases_with_edit_rate(spark):
    words = words_of(prose(1, 2_000))
    rng = random.Random(1)
    edited = [
        " ".join("edit" if rng.random() < edit_rate else word for word in words)
        for edit_rate in (0, 0.005, 0.03, 0.1)
    ]
    candidates = [*edited, prose(2, 2_000)]
    scores = compute_similarities(
        spark, OrderMinHash(n_orders=256), " ".join(words), candidates
    )
    assert 1 == scores[0] > scores[1] > scores[2] > scores[3] > scores[4] == 0


def test_reordering_or_repeating_kmers_lowers_similarity(spark):
    parts = [prose(n, 500) for n in range(4)]
    candidates = [" ".join(parts[::-1]), " ".join(parts * 2)]
    scores = compute_similarities(spark, OrderMinHash(), " ".join(parts), candidates)
    assert all(0.1 < score < 0.45 for score in scores)


def test_text_without_spaces_is_compared_by_characters(spark):
    cjk_text = "".join(
        random.Random(0).choices([*map(chr, range(0x4E00, 0x4F00))], k=600)
    )
    letters = "".join(words_of(prose(0, 150)))
    assert (
        compute_similarities(spark, OrderMinHash(), cjk_text, [cjk_text[1:]])[0] > 0.9
    )
    char_hasher = OrderMinHash(k=8, token_pattern=CHARACTERS)
    assert compute_similarities(spark, char_hasher, letters, [letters[1:]])[0] > 0.9


def test_signature_handles_empty_input_without_shuffle_or_python_udfs(spark, capsys):
    signatures_df = spark.range(0).select(
        OrderMinHash().signature(col("id").cast("string")).alias("s")
    )
    signatures_df.explain()
    plan = capsys.readouterr().out
    assert signatures_df.count() == 0 and not any(
        node in plan for node in ("Python", "Exchange")
    )


def test_revision_similarities_match_reference_on_edge_case_rows(scattered):
    hasher = OrderMinHash(token_pattern=WORD)
    rows = [(3 * n, f"{prose(0, 40 + 9 * n)} {prose(n, 12)}") for n in range(30)]
    rows += [(100 + n // 2, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id"),
        rows[7],
    ]
    docs = with_conflicting_columns(documents(scattered, rows))
    result_df = compare_revisions(
        docs, expr("text || ' ' || left(next_text, 40)"), hasher
    )

    def similarity(*texts):
        entries = (batched(reference_signature(text, hasher), 8) for text in texts)
        return sum(a == b for a, b in zip(*entries)) / hasher.n_orders

    ordered = sorted(
        (math.inf if key is None else -key, text or "", key) for key, text in rows
    )
    assert Counter(
        collect_sorted(result_df, "doc_id", "near_edited", "near_next")
    ) == Counter(
        (key, similarity(text, f"{text} {next_text[:40]}"), similarity(text, next_text))
        for (_, text, key), (_, next_text, _) in zip(ordered, ordered[1:] + ordered[:1])
    )
    assert compare_revisions(docs.limit(0), col("text")).count() == 0
