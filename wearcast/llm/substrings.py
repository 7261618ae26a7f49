"""Cross-document substring deduplication with a count-min sketch prefilter.

The documents are materialized once, in compressed blocks of a few megabytes.

1. Build a sketch of each block's word windows, and merge the sketches (``count_min``).
2. Run exact matching only on windows with an estimated count of at least two. Each block sends one
   lookup per distinct candidate, holding a 128-bit digest and the block's minimum document id for
   it, to check whether the window also occurs under a smaller id. This limits skew: even a passage
   found in a third of all documents adds only one entry per block to its shard.
3. Remove the words covered by duplicate windows from each block.

Responses hold one bit per lookup, in request order, so each block matches them to its windows by
deterministically recomputing its lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from wearcast.llm import packing
from wearcast.llm.batches import SLICE_BYTES, arrow_schema, slice_batches
from wearcast.llm.count_min import (
    RESPONSE_SCHEMA,
    GOLDEN_GAMMA,
    PARTS_SCHEMA,
    CountMinSketch,
    encode_responses,
    decode_responses,
    mix64,
)
from wearcast.llm.text import columns_except
from wearcast.session import materialize
from wearcast.validation import require_columns

WINDOW_WORDS = 13
WINDOWS_PER_SHARD = 2_000_000

_ADDED_COLUMNS_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start:bigint,end:bigint>>"
_BLOCK_SCHEMA = "n_windows bigint, docs binary"
_LOOKUP_SCHEMA = "block bigint, shard bigint, size bigint, digests binary, ids binary"
_MAX_ID = np.iinfo(np.int64).max


def _compress_docs(docs: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
        writer.write_batch(docs)
    return sink.getvalue().to_pybytes()


def _min_id_per_digest(digests: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct digests, the minimum id per digest, and each entry's group index."""
    keys = pa.Array.from_buffers(pa.binary(16), len(ids), [None, pa.py_buffer(digests)])
    encoded = keys.dictionary_encode()
    groups = encoded.indices.to_numpy()
    n_groups = len(encoded.dictionary)
    min_ids = np.full(n_groups, _MAX_ID)
    np.minimum.at(min_ids, groups, ids)
    distinct_digests = np.empty(n_groups, "V16")
    distinct_digests[groups] = digests
    return distinct_digests, min_ids, groups


@dataclass(frozen=True)
class _CandidateWindows:
    """A block's candidate duplicates: distinct windows sorted by shard, and their occurrences."""

    shards: np.ndarray
    digests: np.ndarray
    smallest_ids: np.ndarray
    first_words: np.ndarray
    ids: np.ndarray
    distinct: np.ndarray

    def questions(self, block_id: int) -> list:
        shards, sizes = np.unique(self.shards, return_counts=True)
        packed = [
            packing.pack_values(array, sizes)
            for array in (self.digests, self.smallest_ids)
        ]
        return [np.full(len(shards), block_id), shards, sizes, *packed]

    def beaten(self, responses: pa.Table) -> np.ndarray:
        """Return the start indices of windows that also occur under a smaller id in any block."""
        is_local_duplicate = self.ids > self.smallest_ids[self.distinct]
        return self.first_words[
            is_local_duplicate | decode_responses(responses)[self.distinct]
        ]


class _Block:
    """A tokenized block of documents, with block-wide word indices and window start indices."""

    def __init__(self, docs: pa.RecordBatch, width: int):
        self.docs, self.width = docs, width
        self.texts = docs["text"].cast(pa.large_binary()).to_pylist()
        self.joined = b" ".join([*(text or b"" for text in self.texts), b" " * 8])
        data = np.frombuffer(self.joined, np.uint8)
        self.in_word = (data != 0x20) & (data - 0x09 > 4)
        edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        offsets = np.cumsum([0, *(len(text or b"") + 1 for text in self.texts)])
        self.bounds = np.searchsorted(self.starts, offsets)
        document_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        self.windows = np.flatnonzero(
            np.arange(len(self.starts)) + width <= document_ends
        )

    @classmethod
    def stored(cls, payload: pa.Scalar, width: int) -> _Block:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        return cls(
            pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch(),
            width,
        )

    def rough_hashes(self) -> np.ndarray:
        """Compute a fast hash of each window from the length, prefix and suffix of each word.

        Collisions are safe because they only make the sketch overestimate.
        """
        uint64_view = np.ndarray(len(self.joined) - 7, "<u8", self.joined, strides=1)
        lengths = (self.ends - self.starts).view(np.uint64)
        shift_bits = 64 - 8 * np.minimum(lengths, 8)
        suffixes = uint64_view[np.maximum(self.starts, self.ends - 8)] << shift_bits
        word_hashes = mix64(
            (uint64_view[self.starts] << shift_bits) + mix64(suffixes + lengths)
        )
        count = max(len(word_hashes) - self.width + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for offset in range(self.width):
            hashes *= GOLDEN_GAMMA
            hashes += word_hashes[offset : offset + count]
        return hashes[self.windows]

    def _digests(self, window_starts: np.ndarray) -> np.ndarray:
        """Compute the XXH3-128 digest of each window's full words, joined by single spaces."""
        normalized = np.where(self.in_word, np.frombuffer(self.joined, np.uint8), 0x20)
        text = normalized[self.in_word | np.roll(self.in_word, 1)].tobytes()
        offsets = np.r_[0, np.cumsum(self.ends - self.starts + 1)]
        spans = zip(
            offsets[window_starts].tolist(),
            offsets[window_starts + self.width].tolist(),
        )
        digests = (xxhash.xxh3_128_digest(text[start:end]) for start, end in spans)
        return np.fromiter(digests, "S16", len(window_starts)).view("V16")

    def suspects(
        self, sketch: CountMinSketch, responses: pa.Table, n_shards: int
    ) -> _CandidateWindows:
        window_starts = self.windows[sketch.may_repeat(self.rough_hashes(), responses)]
        doc_ids = self.docs["doc_id"].cast(pa.int64()).fill_null(_MAX_ID).to_numpy()
        ids = doc_ids[np.searchsorted(self.bounds, window_starts, "right") - 1]
        digests, min_ids, groups = _min_id_per_digest(self._digests(window_starts), ids)
        shards = (digests.view("<u8")[::2] % n_shards).astype(np.int64)
        order = np.argsort(shards, kind="stable")
        by_shard = (shards[order], digests[order], min_ids[order])
        return _CandidateWindows(
            *by_shard, window_starts, ids, np.argsort(order)[groups]
        )

    def _text_without(
        self, doc_start: int, doc_end: int, spans: list[list[int]]
    ) -> bytes:
        """Rebuild the text from word ``doc_start`` to ``doc_end``, excluding the given spans.

        Whitespace within each retained run is preserved. A span between two runs is replaced by a
        newline if it contained or bordered one, and by a space otherwise.
        """
        edges = [
            doc_start,
            *(doc_start + edge for span in spans for edge in span),
            doc_end,
        ]
        parts, prev_end = [], None
        for start, stop in zip(edges[::2], edges[1::2]):
            if start < stop:
                if prev_end is not None:
                    gap = self.joined[prev_end : self.starts[start]]
                    parts.append(b"\n" if b"\n" in gap else b" ")
                prev_end = self.ends[stop - 1]
                parts.append(self.joined[self.starts[start] : prev_end])
        return b"".join(parts)

    def without(self, window_starts: np.ndarray, schema: pa.Schema) -> pa.Table:
        """Return the documents with the words covered by the given windows removed."""
        deltas = np.zeros(len(self.starts) + 1, np.int32)
        deltas[window_starts] += 1
        deltas[window_starts + self.width] -= 1
        covered = np.cumsum(deltas) > 0
        n_removed = np.diff(np.r_[0, np.cumsum(covered)][self.bounds])
        texts = list(self.texts)
        removed = [[] for _ in self.texts]
        for doc in np.flatnonzero(n_removed):
            start, end = self.bounds[doc : doc + 2]
            changes = np.diff(covered[start:end], prepend=False, append=False)
            spans = np.flatnonzero(changes).reshape(-1, 2).tolist()
            texts[doc], removed[doc] = self._text_without(start, end, spans), [
                *map(tuple, spans)
            ]
        columns = self.docs.columns
        columns[self.docs.schema.get_field_index("text")] = pa.array(
            texts, "binary"
        ).view("string")
        added_columns = [
            np.diff(self.bounds),
            n_removed,
            pa.array(removed, schema.types[-1]),
        ]
        return pa.table([*columns, *added_columns], schema.names).cast(schema)


def _materialize_blocks(docs: DataFrame, width: int, block_bytes: int) -> DataFrame:
    schema = arrow_schema(docs, StructType.fromDDL(_BLOCK_SCHEMA))

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, block_bytes):
            columns = [[len(_Block(batch, width).windows)], [_compress_docs(batch)]]
            yield pa.record_batch(columns, schema=schema)

    blocks = docs.mapInArrow(build_blocks, _BLOCK_SCHEMA)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _compute_sketch_estimates(
    blocks: DataFrame, sketch: CountMinSketch, width: int
) -> DataFrame:
    schema = arrow_schema(blocks, StructType.fromDDL(PARTS_SCHEMA))

    def build_sketch_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, payload in zip(batch["block"].to_pylist(), batch["docs"]):
                hashes = _Block.stored(payload, width).rough_hashes()
                yield from (
                    part.cast(schema) for part in sketch.parts(block_id, hashes)
                )

    return materialize(
        sketch.merge(blocks.mapInArrow(build_sketch_parts, PARTS_SCHEMA))
    )


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    sketch_depth: int = 2,
    counters_per_window: float = 8.0,
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove the words of any window that also occurs in a document with a smaller ``doc_id``.

    A window is ``window_words`` consecutive words. Windows are matched against the original input,
    before any removal. Each row is returned with its deduplicated ``text``, plus ``n_words``,
    ``n_removed`` and ``removed_spans`` (half-open word ranges). These overwrite columns of the same
    name; all others pass through. The sketch dimensions affect only performance: the defaults give
    a false positive rate of about 1% on unique windows.

    Null, empty and short texts have no windows and are unchanged. Rows with the same id, including
    duplicate rows, are not deduplicated against each other, and null ids sort last. Empty input
    returns an empty result. With 10^13 windows, the probability of any digest collision is 10^-13.
    """
    if min(window_words, sketch_depth) < 1:
        raise ValueError("window_words and sketch_depth must be positive")
    added_schema = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    require_columns(docs, ["doc_id", "text"], "the documents")
    names = docs.select(*columns_except(docs, *added_schema.names)).columns
    safe_names = (
        name if name in ("doc_id", "text") else f"c{i}" for i, name in enumerate(names)
    )
    docs = docs.select(*columns_except(docs, *added_schema.names)).toDF(*safe_names)
    result_schema = StructType([*docs.schema, *added_schema])
    result_arrow_schema = arrow_schema(docs, result_schema)
    lookup_schema = arrow_schema(docs, StructType.fromDDL(_LOOKUP_SCHEMA))
    response_schema = arrow_schema(docs, StructType.fromDDL(RESPONSE_SCHEMA))

    blocks = _materialize_blocks(docs, window_words, block_bytes)
    n_windows = blocks.agg(F.sum("n_windows")).first()[0] or 0
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, n_windows // WINDOWS_PER_SHARD)
    sketch = CountMinSketch.sized(
        sketch_depth, int(n_windows * counters_per_window), parallelism
    )
    estimates = _compute_sketch_estimates(blocks, sketch, window_words)

    def build_lookups(group: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block.stored(group["docs"][0], window_words)
        lookups = block.suspects(sketch, responses, n_shards).questions(
            group["block"][0].as_py()
        )
        return pa.table(lookups, lookup_schema.names).cast(lookup_schema)

    def resolve_lookups(shard: pa.Table) -> pa.Table:
        ids = packing.unpack_values(shard["ids"], "i8")
        _, min_ids, groups = _min_id_per_digest(
            packing.unpack_values(shard["digests"], "V16"), ids
        )
        return encode_responses(shard, ids > min_ids[groups]).cast(response_schema)

    def deduplicate(group: pa.Table, responses: pa.Table) -> pa.Table:
        block = _Block.stored(group["docs"][0], window_words)
        is_exact = responses["is_exact"].to_numpy()
        candidates = block.suspects(sketch, responses.filter(~is_exact), n_shards)
        return block.without(
            candidates.beaten(responses.filter(is_exact)), result_arrow_schema
        )

    by_block = blocks.groupBy("block")
    lookups = by_block.cogroup(estimates.groupBy("block")).applyInArrow(
        build_lookups, _LOOKUP_SCHEMA
    )
    exact_responses = lookups.groupBy("shard").applyInArrow(
        resolve_lookups, RESPONSE_SCHEMA
    )
    all_responses = estimates.withColumn("is_exact", lit(False)).unionByName(
        exact_responses.withColumn("is_exact", lit(True))
    )
    cleaned = by_block.cogroup(all_responses.groupBy("block")).applyInArrow(
        deduplicate, result_schema
    )
    return cleaned.toDF(*names, *added_schema.names)
