"""Test the backtracking BPE encoder against naive BPE and the tokenizers library."""

import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import create_df, load, collect_sorted, uses_jobs
from wearcast.llm import bpe, queries
from wearcast.llm.merges import BoundedCache, MergeTable
from wearcast.validation import InputError

FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'s",
    "'LL",
    " ",
    "  ",
]
FRAGMENTS += [
    "\n",
    "\x1f",
    "\x85",
    "\xa0",
    "\u3000",
    "Σ",
    "İ",
    "\u0301",
    "\u0898\u0323",
]
FRAGMENTS += ["7", "the"]


@pytest.fixture(scope="module", params=[bpe.WORD_VOCABULARY, bpe.BYTE_VOCABULARY])
def both(request):
    path = bpe.vocabulary_path(request.param)
    return bpe.Tokenizer(path), tokenizers.Tokenizer.from_file(path)


def assert_tokenizers_match(tokenizer_pair, texts):
    tokenizer, reference = tokenizer_pair
    expected = [
        enc.ids for enc in reference.encode_batch(texts, add_special_tokens=False)
    ]
    encoded = tokenizer.encode(pa.array([text.encode() for text in texts]))
    assert encoded.to_pylist() == expected
    decoded = reference.decode_batch(expected, skip_special_tokens=False)
    assert tokenizer.decode(encoded).to_pylist() == decoded


def replayed(word, merges):
    parts = list(word)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in ranks
    ]:
        _, pos = min(candidates)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_naive_bpe(seed):
    rng = random.Random(seed)
    tokens, merges = ["\0", "\1", "\2"], []
    while len(merges) < 2 * seed:
        pair = rng.choice(tokens), rng.choice(tokens[:8])
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    table = MergeTable(3, merges)
    for _ in range(200):
        word = "".join(rng.choices(tokens, k=rng.randint(0, 8)))
        assert [table.texts[token] for token in table.encode(word)] == replayed(
            word, merges
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=12).map("".join)
)
def test_encode_and_decode_match_reference_on_arbitrary_text(both, text):
    assert_tokenizers_match(both, [text])


def test_latin_character_tokenization_matches_reference(both):
    assert_tokenizers_match(
        both, [f"a{c}b {c}{c}!{c} 1{c}'s{c} " for c in map(chr, range(0x370))]
    )


def test_very_long_words_match_reference(both):
    assert_tokenizers_match(
        both,
        ["a" * 200_000, "".join(filter(str.isalpha, prose(1, 40_000))), "=-" * 999],
    )


def test_spark_encode_and_decode_handle_edge_cases(spark, both):
    tokenizer, reference = both
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")]
    docs = with_conflicting_columns(documents(spark, rows))
    encoded = bpe.encode(docs, tokenizer)
    assert set(encoded.columns) == set(docs.columns) - {"text"}
    ids = [(doc_id, reference.encode(text or "").ids) for doc_id, text in rows]
    assert collect_sorted(encoded, "doc_id", "ids") == ids[-2:] + ids[:-2]
    texts = [
        (doc_id, reference.decode(tokens), "extra")
        for doc_id, tokens in ids[-2:] + ids[:-2]
    ]
    assert (
        collect_sorted(bpe.decode(encoded, tokenizer), "doc_id", "text", "`odd.name`")
        == texts
    )
    assert bpe.encode_and_decode(docs.limit(0), tokenizer).count() == 0


def test_decoding_skips_null_and_unknown_ids(spark, both):
    tokenizer, reference = both
    rows = [(0, None), (1, []), (2, [500, None, -1, 10**6, 127, 501])]
    decoded = bpe.decode(create_df(spark, "n int, ids array<int>", rows), tokenizer)
    assert collect_sorted(decoded) == [
        (0, ""),
        (1, ""),
        (2, reference.decode([500, 127, 501])),
    ]


def test_rejects_unsupported_vocabularies(tmp_path):
    config = json.loads(Path(bpe.vocabulary_path(bpe.BYTE_VOCABULARY)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(InputError, match="neither"):
        bpe.Tokenizer(str(tmp_path / "other.json"))
    with pytest.raises(InputError, match="ranks before"):
        MergeTable(2, [("\0\1", "\0"), ("\0", "\1")])


def test_bounded_cache_stays_within_capacity():
    squares = BoundedCache(lambda n: n * n, 10)
    assert [squares[n] for n in range(25)] == [n * n for n in range(25)] and len(
        squares
    ) <= 10


@uses_jobs(queries.token_digests)
def test_sample_document_digests_match_reference(runs, data_dir):
    reference = tokenizers.Tokenizer.from_file(bpe.vocabulary_path(bpe.WORD_VOCABULARY))
    expected = []
    for doc in load(data_dir, "documents").itertuples():
        ids = reference.encode(doc.text or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc.doc_id, len(ids), *digests))
    assert sorted(runs[queries.token_digests].itertuples(index=False)) == sorted(
        expected
    )
