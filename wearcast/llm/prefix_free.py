"""Count frequent phrases exactly using prefix-free parsing (Boucher et al., 2019).

Texts are split by content-defined chunking: the hash of a sliding window of words determines
whether it is a trigger. A chunk spans from one trigger to the end of the next, so identical
passages produce identical chunks at any position. Phrases are counted in the deduplicated chunks,
weighted by chunk frequency. Adjacent chunks overlap by one trigger, and a phrase starting in the
overlap is assigned to the later chunk.

Hashes only choose chunk boundaries and prune candidates. Chunks and phrases are grouped by text.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, lit, regexp_count, rtrim
from xxhash import xxh3_64_intdigest

from wearcast.llm.batches import slice_batches
from wearcast.llm.text import utf8
from wearcast.session import materialize_and_release, ensure_min_partitions

UNKNOWN_LANGUAGE = "und"

# Each delimiter is replaced with a BOUNDARY_MARKER token, which no phrase may contain.
PHRASE_DELIMITERS = b".,;:!?\x0a\x0b\x0c\x0d"
BOUNDARY_MARKER = b"."

# The Bloom filter has one 64-bit cell per PHRASES_PER_CELL frequent phrases, capped at 16 MB.
PHRASES_PER_CELL = 2
MAX_CELLS = 2**21

_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + PHRASE_DELIMITERS,
    string.ascii_lowercase.encode() + BOUNDARY_MARKER * len(PHRASE_DELIMITERS),
)
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_values(values: pa.Array) -> np.ndarray:
    encoded = values.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[
        encoded.indices.to_numpy()
    ]


def _split_at_offsets(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class _WordIndex:
    """An index of the words in a batch of texts. Each word must be followed by exactly one space.

    For each word, ``owners`` holds the index of its text and ``remaining`` holds the number of
    words left in that text, including itself.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._content = np.frombuffer(b"".join(texts), np.uint8)
        self._offsets = np.r_[0, np.flatnonzero(self._content == ord(" ")) + 1]
        self.firsts = np.searchsorted(self._offsets, np.cumsum([0, *map(len, texts)]))
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.firsts))
        self.remaining = self.firsts[1:][self.owners] - np.arange(len(self.owners))

    def hashes(self, length: int) -> np.ndarray:
        """Hash the n-gram of ``length`` words starting at each word."""
        word_hashes = _hash_values(_split_at_offsets(self._content, self._offsets))
        shifted = (np.roll(word_hashes, -shift) for shift in range(1, length))
        return reduce(lambda acc, x: acc * _ODD_MULTIPLIER + x, shifted, word_hashes)

    def are_unbroken(self, length: int) -> np.ndarray:
        """Return a mask of positions whose n-gram of ``length`` words has no boundary marker."""
        is_word = self._content[self._offsets[:-1]] != ord(BOUNDARY_MARKER)
        return np.logical_and.reduce(
            [np.roll(is_word, -shift) for shift in range(length)]
        )

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text of each word span ``[start, end)``."""
        byte_starts = self._offsets[starts]
        sizes = self._offsets[ends] - byte_starts
        offsets = np.r_[0, np.cumsum(sizes)]
        byte_indices = np.arange(offsets[-1]) + np.repeat(
            byte_starts - offsets[:-1], sizes
        )
        return _split_at_offsets(self._content[byte_indices], offsets)


def _aggregate_counts(
    batch: pa.RecordBatch, row_indices: np.ndarray, words: pa.Array, counts: np.ndarray
) -> list[pa.RecordBatch]:
    """Sum ``counts`` by language and ``words``, looking up each row's language in ``batch``."""
    keys = {
        "lang": batch["lang"].take(row_indices),
        "words": words.cast(batch["words"].type),
    }
    groups = pa.table(keys | {"count": counts}).group_by(list(keys), use_threads=False)
    totals = groups.aggregate([("count", "sum")]).select([*keys, "count_sum"])
    return totals.rename_columns([*keys, "count"]).to_batches()


def _sum_partial_counts(df: DataFrame, count_partition) -> DataFrame:
    partial_counts = df.mapInArrow(
        count_partition, "lang string, words binary, count bigint"
    )
    return partial_counts.groupBy("lang", "words").agg(F.sum("count").alias("count"))


def build_chunk_dictionary(
    docs: DataFrame, overlap: int, chunk_words: int
) -> DataFrame:
    """Return the distinct chunks (``words``) and their frequencies (``count``) per language.

    On average, one in ``chunk_words`` windows of ``overlap`` words is a trigger. Each text is padded
    with a trailing window of boundary markers, so every chunk is assigned the phrases that start
    before its last ``overlap`` words.
    """
    padding = [BOUNDARY_MARKER] * overlap + [b""]

    def normalize_text(text: bytes) -> bytes:
        return b" ".join(
            text.translate(_NORMALIZATION_TABLE)
            .replace(BOUNDARY_MARKER, b" %b " % BOUNDARY_MARKER)
            .split()
            + padding
        )

    def count_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _WordIndex(list(map(normalize_text, batch["words"].to_pylist())))
            is_trigger = (words.hashes(overlap) >> 32) % chunk_words == 0
            is_trigger[words.firsts[:-1]] = True
            is_content = words.remaining > overlap
            bounds = np.flatnonzero(
                is_trigger & is_content | (words.remaining == overlap)
            )
            start_indices = np.flatnonzero(is_content[bounds])
            chunks = words.runs(
                bounds[start_indices], bounds[start_indices + 1] + overlap
            )
            yield from _aggregate_counts(
                batch,
                words.owners[bounds[start_indices]],
                chunks,
                np.ones_like(start_indices),
            )

    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    return _sum_partial_counts(
        ensure_min_partitions(
            docs.select(lang.alias("lang"), utf8("text").alias("words"))
        ),
        count_chunks,
    )


def _marks(
    batch: pa.RecordBatch, words: _WordIndex, length: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and three-bit mask for each phrase of ``length`` words."""
    keys = (
        words.hashes(length) + _hash_values(batch["lang"])[words.owners]
    ) * _ODD_MULTIPLIER
    masks = reduce(
        np.bitwise_or, (np.uint64(1) << (keys >> shift & 63) for shift in (14, 20, 26))
    )
    return ((keys >> 32) % n_cells).astype(np.int32), masks.view(np.int64)


def _build_bloom_filter(phrases: DataFrame, length: int, max_cells: int) -> Broadcast:
    """Build and broadcast a Bloom filter of the phrases with ``length`` words.

    Its size is capped at ``max_cells``. False positives are rare until it saturates.
    """
    phrases = phrases.filter(
        regexp_count(col("words").cast("string"), lit(" ")) == length
    )
    n_cells = min(phrases.count() // PHRASES_PER_CELL + 1, max_cells)

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _WordIndex(batch["words"].to_numpy(zero_copy_only=False))
            columns = [
                array[words.firsts[:-1]]
                for array in _marks(batch, words, length, n_cells)
            ]
            yield pa.record_batch(columns, names=["cell", "bits"])

    cell_masks = phrases.mapInArrow(hash_phrases, "cell int, bits bigint")
    cell_indices, masks = (
        cell_masks.groupBy("cell").agg(bit_or("bits")).toArrow().columns
    )
    cells = np.zeros(n_cells, np.int64)
    cells[cell_indices.to_numpy()] = masks.to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(cells)


def _count_phrases(
    dictionary: DataFrame, overlap: int, lengths: range, bloom_filter: Broadcast | None
) -> DataFrame:
    """Count phrases of the given lengths, pruning candidates with ``bloom_filter`` if provided.

    A candidate is counted only if all its subphrases of ``lengths[0] - 1`` words pass the filter.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = _WordIndex(batch["words"].to_numpy(zero_copy_only=False))
            is_candidate = words.remaining > overlap
            passes_filter = words.are_unbroken(1)
            if bloom_filter:
                cell_indices, masks = _marks(
                    batch, words, lengths[0] - 1, len(bloom_filter.value)
                )
                passes_filter = bloom_filter.value[cell_indices] & masks == masks
            is_candidate &= passes_filter
            for shift, length in enumerate(lengths, 1):
                if bloom_filter:
                    is_candidate &= np.roll(passes_filter, -shift) & words.are_unbroken(
                        length
                    )
                starts = np.flatnonzero(is_candidate)
                row_indices = words.owners[starts]
                weights = batch["count"].to_numpy()[row_indices]
                yield from _aggregate_counts(
                    batch, row_indices, words.runs(starts, starts + length), weights
                )

    return _sum_partial_counts(dictionary, count_partition)


def find_frequent_phrases(
    docs: DataFrame,
    max_words: int,
    min_count: int,
    chunk_words: int = 24,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Return each ``phrase`` of up to ``max_words`` words with ``count >= min_count``, per ``lang``.

    ASCII letters are lowercased, phrases never span ``PHRASE_DELIMITERS``, and overlapping
    occurrences all count. The empty phrase matches at every word, so its count is the language's
    total word count.

    A phrase cannot be more frequent than its subphrases (the Apriori property). Each pass over the
    dictionary therefore handles the next range of lengths and shuffles only phrases whose
    subphrases pass a Bloom filter built from the previous pass. Saturating the filter's
    ``max_cells`` increases shuffle size but does not change the result.
    """
    overlap = max(max_words - 1, 1)
    dictionary = materialize_and_release(
        build_chunk_dictionary(docs, overlap, chunk_words)
    )
    results, prev_length = [], 0
    while prev_length < max_words:
        bloom_filter = (
            _build_bloom_filter(results[-1], prev_length, max_cells)
            if results
            else None
        )
        # Few long phrases have frequent subphrases, so one pass can handle several lengths.
        lengths = (
            range(prev_length + 1, max(prev_length + 2, 2 * prev_length))
            if results
            else range(2)
        )
        lengths = range(lengths.start, min(lengths.stop, max_words + 1))
        counts = _count_phrases(dictionary, overlap, lengths, bloom_filter)
        results.append(
            materialize_and_release(counts.filter(col("count") >= min_count))
        )
        prev_length = lengths[-1]
    phrase = rtrim(col("words").cast("string")).alias("phrase")
    return reduce(DataFrame.union, results).select("lang", phrase, "count")
