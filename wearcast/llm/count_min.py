"""A distributed count-min sketch (Cormode and Muthukrishnan, 2005).

The sketch must scale with the corpus to be an effective filter, so it is never held on one node.
Its counters are partitioned into shards of bounded size. Each input block builds a local sketch and
sends its non-zero counters to their shards. Each shard sums the counters across blocks and tells
each block which of its counters reached 2. Counters saturate at 2, since only duplicates matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wearcast.llm import packing
from wearcast.llm.batches import arrow_schema

SHARD_COUNTERS = 2**23

PARTS_SCHEMA = "block bigint, shard bigint, size bigint, counters binary"
RESPONSE_SCHEMA = "block bigint, shard bigint, size bigint, flags binary"

# SplitMix64 generator constants.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values so that every output bit depends on all input bits."""
    values = (values ^ values >> 30) * _MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MULTIPLIERS[1]
    return values ^ values >> 31


def encode_responses(requests: pa.Table, flags: np.ndarray) -> pa.Table:
    """Build a shard's ``RESPONSE_SCHEMA`` rows, with one flag per item sent by each block."""
    packed = packing.pack_flags(flags, requests["size"].to_numpy())
    return requests.select(["block", "shard", "size"]).append_column("flags", packed)


def decode_responses(responses: pa.Table) -> np.ndarray:
    """Unpack the flags from one block's ``RESPONSE_SCHEMA`` rows, in shard order."""
    responses = responses.sort_by("shard")
    return packing.unpack_flags(responses["flags"], responses["size"].to_numpy())


@dataclass(frozen=True)
class CountMinSketch:
    """Sketch dimensions: ``depth`` rows of ``width`` counters, in shards of ``shard_size``."""

    depth: int
    width: int
    shard_size: int

    @classmethod
    def sized(cls, depth: int, min_width: int, min_shards: int) -> CountMinSketch:
        """Create a sketch with at least the given width and shard count. No shard spans rows."""
        shards_per_row = max(-(-min_shards // depth), -(-min_width // SHARD_COUNTERS))
        shard_size = min_width // shards_per_row + 1
        return cls(depth, shard_size * shards_per_row, shard_size)

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        offsets = mix64(hashes + (row + 1) * GOLDEN_GAMMA % 2**64) % self.width
        return offsets.view(np.int64) + row * self.width

    def parts(self, block_id: int, hashes: np.ndarray) -> list[pa.RecordBatch]:
        """Build one block's local sketch as ``PARTS_SCHEMA`` record batches.

        Each counter is encoded as twice its offset in the shard, plus 1 if it has reached 2.
        """
        batches = []
        for row in range(self.depth if len(hashes) else 0):
            cells, counts = np.unique(self._cells(hashes, row), return_counts=True)
            shards, sizes = np.unique(cells // self.shard_size, return_counts=True)
            counters = packing.pack_ascending(
                cells % self.shard_size * 2 + (counts > 1), sizes
            )
            columns = [np.full(len(shards), block_id), shards, sizes, counters]
            batches.append(
                pa.record_batch(columns, ["block", "shard", "size", "counters"])
            )
        return batches

    def merge(self, parts_df: DataFrame) -> DataFrame:
        """Sum the local sketches by shard and return ``RESPONSE_SCHEMA`` rows."""
        schema = arrow_schema(parts_df, StructType.fromDDL(RESPONSE_SCHEMA))

        def merge_shard(shard: pa.Table) -> pa.Table:
            counters = packing.unpack_ascending(
                shard["counters"], shard["size"].to_numpy()
            )
            totals = np.zeros(self.shard_size, np.uint32)
            np.add.at(totals, counters >> 1, (1 + (counters & 1)).astype(np.uint32))
            return encode_responses(shard, totals[counters >> 1] > 1).cast(schema)

        return parts_df.groupBy("shard").applyInArrow(merge_shard, RESPONSE_SCHEMA)

    def may_repeat(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the indices of a block's items whose counter reached 2 in every row.

        Counters only overestimate, so every item with a duplicate in any block is included.
        """
        indices = np.arange(len(hashes))
        flags = decode_responses(responses)
        for row in range(self.depth):
            cells, inverse = np.unique(self._cells(hashes, row), return_inverse=True)
            indices = indices[flags[inverse[indices]]]
            flags = flags[len(cells) :]
        return indices
