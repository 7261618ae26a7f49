"""Near-duplicate grouping with SimHash (Charikar, 2002) and a meet-in-the-middle search.

Two fingerprints are within Hamming distance r if and only if some value is within r / 2 bits of
both. Each distinct fingerprint therefore emits every variant within half the radius (2,081 for a
radius of 4), and fingerprints that share a variant become candidates. There are no false negatives.

Variants are partitioned by a linear hash: ``hash(fingerprint ^ flips)`` equals
``hash(fingerprint) ^ hash(flips)``. All variants of a fingerprint with the same partition key are
shuffled as one row and exploded afterward, which makes the shuffle 15 times smaller. Spark's
external sort then makes equal variants adjacent. A variant has no more fingerprints than a
fingerprint has variants, so duplicate documents cannot create a hot key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched, combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
)

from wearcast.functions import sql
from wearcast.llm.text import row_key, utf8
from wearcast.operators.components import connected_components
from wearcast.operators.joins import Dimension, lookup
from wearcast.session import materialize
from wearcast.validation import require_columns

BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4

SHINGLE_BATCH_SIZE = 50_000
VARIANTS_PER_TASK = 2_000_000
MAX_TASKS = 2**22
MIN_ROUTE_BITS = 16


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for digests in batched(
        map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)), SHINGLE_BATCH_SIZE
    ):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        n_shingles += len(digests)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def fingerprint(text: str | Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as BIGINT: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are word n-grams, with ASCII letters lowercased and duplicates included. A text with
    fewer than ``shingle_words`` words is a single shingle. Null or blank text has fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(_fingerprint(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))

    return compute_fingerprints(utf8(text))


def _sorted_variants(fingerprints: DataFrame, reach: int) -> DataFrame:
    """Return each ``variant`` within ``reach`` bits of a ``fingerprint``, equal ones adjacent."""
    hamming_ball = [
        bits for count in range(reach + 1) for bits in combinations(range(BITS), count)
    ]
    required_tasks = fingerprints.count() * len(hamming_ball) // VARIANTS_PER_TASK
    n_tasks = min(
        MAX_TASKS,
        max(required_tasks, fingerprints.sparkSession.sparkContext.defaultParallelism),
    )
    key_bits = max(MIN_ROUTE_BITS, n_tasks.bit_length() + 4)

    masks_by_hash = defaultdict(list)
    for bits in hamming_ball:
        mask_hash = reduce(xor, (1 << bit % key_bits for bit in bits), 0)
        flip_mask = sum(1 << bit for bit in bits)
        masks_by_hash[mask_hash].append(f"{np.uint64(flip_mask).view(np.int64)}L")
    mask_groups = expr(sql.array(map(sql.array, masks_by_hash.values())))
    mask_hashes = expr(sql.array(map(str, masks_by_hash)))

    shifted = (
        shiftrightunsigned("fingerprint", offset) for offset in range(0, BITS, key_bits)
    )
    fingerprint_hash = reduce(Column.bitwiseXOR, shifted).bitwiseAND(2**key_bits - 1)
    return (
        fingerprints.select(
            "fingerprint", posexplode(mask_hashes).alias("bundle", "detour")
        )
        .drop("detour")
        .repartition(n_tasks, fingerprint_hash.bitwiseXOR(mask_hashes[col("bundle")]))
        .select("fingerprint", explode(mask_groups[col("bundle")]).alias("flips"))
        .select(
            col("fingerprint").bitwiseXOR(col("flips")).alias("variant"), "fingerprint"
        )
        .sortWithinPartitions("variant")
    )


def _candidate_pairs(
    variants: np.ndarray, fingerprints: np.ndarray, reach: int, is_even: bool
) -> list:
    """Return candidate pairs of fingerprints that share a variant. ``variants`` must be sorted.

    For an even radius, all fingerprints that share a variant match, so each is paired only with
    the smallest (the hub). For an odd radius, the hub must be fewer than ``reach`` bits from the
    variant. If there is no such fingerprint, the variant does not establish a match.
    """
    equals_next = variants[1:] == variants[:-1]
    is_shared = np.r_[equals_next, False] | np.r_[False, equals_next]
    variants = variants[is_shared]
    fingerprints = fingerprints[is_shared]
    is_too_far = (
        np.bitwise_count((variants ^ fingerprints).view(np.uint64)) == reach
    ) & (not is_even)
    fingerprints = fingerprints[np.lexsort((fingerprints, is_too_far, variants))]
    hubs = fingerprints[np.searchsorted(variants, variants)]
    is_candidate = hubs != fingerprints
    if is_even:
        # A pair shares up to 128 variants. Emit it only where the non-hub fingerprint flips the
        # lowest differing bits. If that variant has a smaller hub, both connect to it by induction.
        diff_bits = hubs ^ fingerprints
        for _ in range(reach):
            diff_bits &= diff_bits - 1
        is_candidate &= variants == hubs ^ diff_bits
    return [pa.array(hubs[is_candidate]), pa.array(fingerprints[is_candidate])]


def _find_collisions(
    batches: Iterator[pa.RecordBatch], reach: int, is_even: bool
) -> Iterator[pa.RecordBatch]:
    """Yield pairs from sorted batches, buffering the last variant as it may span batches."""
    buffered = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        tail_start = np.searchsorted(rows[0], rows[0, -1])
        buffered = rows[:, tail_start:]
        if tail_start:
            yield pa.record_batch(
                _candidate_pairs(*rows[:, :tail_start], reach, is_even), ["a", "b"]
            )
    if buffered.size:
        yield pa.record_batch(_candidate_pairs(*buffered, reach, is_even), ["a", "b"])


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return pairs ``(a, b)`` within ``max_distance`` bits.

    Not every pair in a dense group is listed, but the connected components are the same.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6; beyond that the variants are too many"
        )
    reach = (max_distance + 1) // 2
    find_collisions = partial(
        _find_collisions, reach=reach, is_even=max_distance % 2 == 0
    )
    candidates = _sorted_variants(fingerprints, reach).mapInArrow(
        find_collisions, "a bigint, b bigint"
    )
    return candidates.distinct().filter(expr("bit_count(a ^ b)") <= max_distance)


def _group_by_similarity(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group's ``first`` key (null for singletons)."""
    require_columns(docs, ["doc_id", "text"], "the documents")
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    rows = materialize(docs.select(row_key(docs).alias("key"), fingerprint_col))
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    fingerprint_counts = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(sort_key).alias("senior"), F.count("*").alias("n")
        )
    )
    pairs = find_similar_pairs(fingerprint_counts.select("fingerprint"), max_distance)
    members = connected_components(fingerprint_counts, pairs, "fingerprint")
    groups = members.groupBy("component").agg(
        F.min("senior")["key"].alias("first"), F.sum("n").alias("group_size")
    )
    duplicates = lookup(members, groups.filter("group_size > 1"), ["component"])
    canonical_keys = duplicates.select("fingerprint", "first", "group_size")
    return lookup(rows, canonical_keys, ["fingerprint"], "left")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``fingerprint``, ``component_id`` and ``group_size`` for each ``(doc_id, text)``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest id. Null and blank texts have fingerprint 0
    and are linked like any others. A component's id is null only if all its ids are null. Duplicate
    rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    projected = require_columns(docs, ["doc_id", "text"], "the documents").select(
        "doc_id", "text"
    )
    return _group_by_similarity(projected, shingle_words, max_distance).select(
        "key.doc_id",
        "fingerprint",
        coalesce("first", "key")["doc_id"].alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate to one row per group of ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with ties broken by row hash. If that row has exact
    duplicates, one copy is kept.
    """
    duplicates = _group_by_similarity(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    key_counts = duplicates.groupBy(
        "key", (col("key") == col("first")).alias("stays")
    ).count()
    affected_keys = Dimension(
        key_counts.filter("NOT stays OR count > 1").drop("count"), ["key"]
    )
    rows = docs.select(struct("*").alias("doc"), row_key(docs).alias("key"))
    # Identical rows are rare even when near-duplicates are common, so size their lookup separately.
    deduplicated = lookup(
        rows, affected_keys.rows.filter("stays"), ["key"]
    ).dropDuplicates(["key"])
    return (
        affected_keys.attach(rows, "left_anti")
        .select("doc.*")
        .union(deduplicated.select("doc.*"))
    )
