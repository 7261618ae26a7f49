"""Corpus-scale byte-pair encoding and decoding that matches the output of ``tokenizers``.

Both are map-only and need no shuffle. The vocabulary, whose size doesn't depend on the corpus, is
broadcast once, and each Python worker keeps a bounded cache of encoded words.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wearcast.llm.batches import replace_column, broadcast_object
from wearcast.llm.merges import BoundedCache, MergeTable
from wearcast.llm.text import utf8
from wearcast.validation import InputError

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"

MAX_VOCABULARY_BYTES = 64 * 2**20
MAX_CACHED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 8 * 2**20

# Pre-tokenization patterns for the two vocabulary types.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Below this code point, all Unicode versions agree and text is already NFC-normalized.
FIRST_COMBINING_MARK = "\u0300"
PROBE_TEXT = "It's 42 \tÉTÉ's?!  x\n\ny"

# Vocabulary files store printable bytes as is, and map the rest to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 0x100)
)


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Tokenizer:
    """A BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Supports byte-level vocabularies that preserve whitespace, and lowercase vocabularies that drop
    it and use an end-of-word suffix. Any other file is rejected. Added tokens found in the text
    are encoded to their own ids.
    """

    def __init__(self, path: str):
        if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
            raise InputError(f"The vocabulary {path} is too large to broadcast")
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        self._word_end = model.get("end_of_word_suffix")
        self._pattern = regex.compile(
            WORD_END_PATTERN if self._word_end else BYTE_LEVEL_PATTERN
        )
        # Normalize and pre-tokenize non-Latin scripts with the Unicode tables of ``tokenizers``.
        hf_tokenizer = tokenizers.Tokenizer.from_file(path)
        self._normalizer = hf_tokenizer.normalizer
        self._splitter = hf_tokenizer.pre_tokenizer
        if not self._supports(config):
            raise InputError(
                f"{path} is neither a byte-level nor a word-end BPE vocabulary"
            )

        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._table = MergeTable(
            512, (tuple(map(self._symbols, pair)) for pair in merges)
        )
        token_to_id = {
            self._symbols(token): token_id for token, token_id in model["vocab"].items()
        }
        self._ids = [
            array("i", [token_to_id.get(text, -1)]).tobytes()
            for text in self._table.texts
        ]
        self._words = BoundedCache(self._encode_chunk, MAX_CACHED_WORDS)
        self._word_bytes = 0

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._added = {
            text.encode(): array("i", [added_tokens[text]]).tobytes()
            for text in added_tokens
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(
            b"(%s)" % (b"|".join(longest_first) or b"(?!)")
        )

        # Without a decoder, ``tokenizers`` joins the raw tokens with spaces.
        self._separator = b"" if config["decoder"] else b" "
        id_to_piece = {
            token_id: (
                self._symbols(token).encode("latin-1")
                if config["decoder"]
                else token.encode()
            )
            for token, token_id in model["vocab"].items()
            if token not in added_tokens
        } | {token_id: token.encode() for token, token_id in added_tokens.items()}
        pieces = [
            id_to_piece.get(token_id, b"") for token_id in range(max(id_to_piece) + 1)
        ]
        self._piece_bytes = b"".join(pieces)
        self._piece_offsets = np.cumsum([0, *map(len, pieces)], dtype=np.int32)

    def _supports(self, config: dict) -> bool:
        model = config["model"]
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        unsupported_flags = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if self._word_end else []),
        )
        return (
            model["type"] == "BPE"
            and not any(map(model.get, unsupported_options))
            and not any(
                token[flag]
                for token in config["added_tokens"]
                for flag in unsupported_flags
            )
            and (config["decoder"] or {}).get("type")
            == (None if self._word_end else "ByteLevel")
            and all(
                chr(code_point) + suffix in model["vocab"]
                for code_point in [*_PRINTABLE_BYTES, *_NON_PRINTABLE_BYTES]
                for suffix in ("", self._word_end or "")
            )
            and self._splitter is not None
            and not config["pre_tokenizer"].get("add_prefix_space")
            and self._split_latin(PROBE_TEXT) == self._split_any_script(PROBE_TEXT)
        )

    def _symbols(self, token: str) -> str:
        """Convert a token to one character per byte, adding 256 to a byte that ends a word."""
        symbols = token.translate(_NON_PRINTABLE_BYTES)
        stem = symbols.removesuffix(self._word_end or "")
        return (
            stem[:-1] + chr(ord(stem[-1]) + 256)
            if stem and stem != symbols
            else symbols
        )

    def _split_latin(self, text: str) -> list[str]:
        return self._pattern.findall(text.lower() if self._word_end else text)

    def _split_any_script(self, text: str) -> list[str]:
        text = self._normalizer.normalize_str(text) if self._normalizer else text
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        self._word_bytes = len(chunk) + (self._word_bytes if self._words else 0)
        if self._word_bytes > MAX_CACHED_WORD_BYTES:
            self._words.clear()
            self._word_bytes = len(chunk)
        text = chunk.decode(errors="replace")
        is_latin = text.isascii() or max(text) < FIRST_COMBINING_MARK
        tokens = []
        for word in (
            self._split_latin(text) if is_latin else self._split_any_script(text)
        ):
            symbols = word.encode().decode("latin-1")
            if self._word_end:
                symbols = symbols[:-1] + chr(ord(symbols[-1]) + 256)
            tokens += self._table.encode(symbols)
        return b"".join(map(self._ids.__getitem__, tokens))

    def _packed_ids(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed 4-byte token ids, chunking it only at word boundaries."""
        parts = self._added_pattern.split(text)
        for i, part in enumerate(parts):
            if i % 2:
                parts[i] = self._added[part]
            else:
                chunks = (
                    part.split()
                    if self._word_end
                    else re.split(rb"(?= )(?<=[!-~])", part)
                )
                parts[i] = b"".join(map(self._words.__getitem__, chunks))
        return b"".join(parts)

    def count(self, text: str) -> int:
        """Return the number of tokens in the text."""
        return len(self._packed_ids(text.encode())) // 4

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token ids."""
        packed_ids = list(map(self._packed_ids, texts.to_pylist()))
        offsets = np.cumsum([0, *map(len, packed_ids)]) // 4
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), np.int32)
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each sequence of token ids, looking up token bytes by offset in a shared buffer."""
        offsets = self._piece_offsets
        vocab_size = len(self._piece_offsets) - 1
        ids = sequences.flatten().fill_null(-1).to_numpy()
        is_known = (
            (ids >= 0)
            & (ids < vocab_size)
            & (np.diff(offsets).take(ids, mode="clip") > 0)
        )
        ends = np.cumsum(sequences.value_lengths().fill_null(0).to_numpy())
        bounds = np.r_[0, np.cumsum(is_known)][np.r_[0, ends]]

        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._piece_bytes)]
        pieces = pa.Array.from_buffers(pa.binary(), vocab_size, buffers).take(
            ids[is_known]
        )
        texts = pc.binary_join(
            pa.ListArray.from_arrays(bounds, pieces), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace each row's ``text`` with its token ``ids``; null or empty text gives an empty array.

    Texts are not truncated and duplicate rows are kept. Other columns pass through, except for an
    existing ``ids`` column. Empty input returns an empty DataFrame.
    """
    tokenizer_bc = broadcast_object(docs_df, tokenizer)
    return replace_column(
        docs_df,
        "text",
        utf8("text"),
        lambda texts: [tokenizer_bc.value.encode(texts)],
        "ids array<int>",
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace each row's ``ids`` with the decoded ``text``; other columns pass as in ``encode``.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    tokenizer_bc = broadcast_object(encoded_df, tokenizer)
    return replace_column(
        encoded_df,
        "ids",
        col("ids"),
        lambda ids: [tokenizer_bc.value.decode(ids)],
        "text string",
    )


def encode_and_decode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode like ``encode`` and, in the same pass, add ``decoded``: the text as a model sees it."""
    tokenizer_bc = broadcast_object(docs_df, tokenizer)

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)]

    return replace_column(
        docs_df, "text", utf8("text"), round_trip, "ids array<int>, decoded string"
    )
