"""Fingerprint similarity of each document to its revision and to the next document.

The second score is a baseline for unrelated texts, which helps choose a threshold for the first.
Only built-in functions are used, and the texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    get,
    lead,
    posexplode,
    when,
)

from wearcast.llm.order_minhash import (
    OrderMinHash,
    count_below,
    signature_similarity,
    to_hex,
)
from wearcast.llm.text import null_to_empty
from wearcast.validation import require_columns

RANGES_PER_PARTITION = 8


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Partition by id range, copying the next lower document into each range as a ``lent`` row.

    Upper bounds are existing ids, so each row can be checked on its own to see whether the next
    range needs a copy. The highest id wraps around to the lowest range.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_ranges = RANGES_PER_PARTITION * n_partitions
    fractions = ", ".join(f"{i / n_ranges}D" for i in range(1, n_ranges))
    quantiles = expr(
        f"approx_percentile(doc_id, array({fractions}), {max(10_000, 4 * n_ranges)})"
    )
    split_points, max_id = docs.agg(quantiles, F.max("doc_id")).first()
    # Quantiles are computed as doubles, so very large ones lose precision and may match no id.
    range_ends = sorted(
        {end for end in split_points or () if abs(end) < 2**53} | {max_id or 0}
    )
    bounds = expr(f"array({', '.join(f'{end}L' for end in range_ends)})")

    range_id = col("own")
    is_boundary = get(bounds, range_id) == col("doc_id")
    target_ranges = when(is_boundary, array(range_id, range_id + 1)).otherwise(
        array(range_id)
    )
    return (
        docs.withColumn("own", count_below(bounds, col("doc_id")))
        .select(*docs.columns, posexplode(target_ranges).alias("lent", "range"))
        .withColumn("range", col("range") % len(range_ends))
        .repartition(n_partitions, "range")
    )


def compare_revisions(
    docs: DataFrame, revised_text: Column, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return both hex fingerprints, ``near_edited`` and ``near_next`` for each ``(doc_id, text)``.

    ``revised_text`` is an expression over ``text`` and ``next_text``, returned as ``edited``. The
    next document has the next lower id, wrapping around from the lowest to the highest. Null ids
    sort lowest, and rows with equal ids, including duplicates, are ordered by text. Null text is
    treated as empty, long texts are not truncated, other columns are ignored, and empty input
    gives an empty result.
    """
    require_columns(docs, ["doc_id", "text"], "the documents")
    window = Window.partitionBy("range").orderBy("lent", desc("doc_id"), "text")

    def lead_or_current(name: str) -> Column:
        return coalesce(lead(name).over(window), col(name)).alias(f"next_{name}")

    return (
        _partition_by_id_range(
            docs.select("doc_id", null_to_empty("text").alias("text"))
        )
        .withColumn("signature", hasher.signature("text"))
        .select("*", lead_or_current("text"), lead_or_current("signature"))
        .filter("lent = 0")
        .withColumn("edited", revised_text)
        .withColumn("edited_signature", hasher.signature("edited"))
        .select(
            *("doc_id", "text", "edited"),
            to_hex("signature").alias("fingerprint"),
            to_hex("edited_signature").alias("edited_fingerprint"),
            signature_similarity("signature", "edited_signature").alias("near_edited"),
            signature_similarity("signature", "next_signature").alias("near_next"),
        )
    )
