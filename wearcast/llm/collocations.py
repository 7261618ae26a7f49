"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    size,
    struct,
)

from wearcast.llm.prefix_free import find_frequent_phrases
from wearcast.operators.joins import Dimension
from wearcast.operators.ordering import with_row_number
from wearcast.session import materialize
from wearcast.validation import require_columns

# The products need up to 38 digits, and `div` floors their exact quotient.
_SCORE_SQL = """
    cast(a AS decimal(19)) * cast(n AS decimal(19)) * 1000
    div (cast(l AS decimal(19)) * cast(r AS decimal(19)))
"""


@dataclass(frozen=True)
class CollocationMiner:
    """Finds phrases of 2 to ``max_words`` words occurring at least ``min_count`` times per language.

    A phrase is dropped as a fragment if a longer phrase containing it accounts for at least
    ``fragment_percent`` percent of its occurrences. ``chunk_words`` is the mean stride of the
    prefix-free parse and does not affect the results.
    """

    max_words: int = 5
    min_count: int = 100
    fragment_percent: int = 100
    chunk_words: int = 24

    def __post_init__(self) -> None:
        if (
            self.max_words < 2
            or min(self.min_count, self.fragment_percent, self.chunk_words) < 1
        ):
            raise ValueError(f"Settings out of range: {self}")

    def mine(self, docs_df: DataFrame) -> DataFrame:
        """Return all collocations in documents ``(text, lang)``, with their ``rank`` per language.

        Phrases are ranked by ``score`` and ``a``, both descending, with ties broken by UTF-8 byte
        order. Null text is treated as empty and a null language as ``und``. Texts are not truncated
        or deduplicated. Other columns are ignored, and empty input gives no rows.
        """
        require_columns(docs_df, ["text", "lang"], "the documents")
        counts_df = find_frequent_phrases(
            docs_df, self.max_words, self.min_count, self.chunk_words
        )
        order_by = [desc("score"), desc("a"), "phrase"]
        return with_row_number(
            materialize(self.score(counts_df)), ["lang"], order_by
        ).select(
            "lang", col("place").alias("rank"), "phrase", "a", "l", "r", "n", "score"
        )

    def score(self, counts_df: DataFrame) -> DataFrame:
        """Score each non-fragment phrase from ``find_frequent_phrases`` by its lowest-scoring split.

        A phrase occurs ``a`` times in ``n`` words, and its left and right parts occur ``l`` and
        ``r`` times. A split scores ``floor(1000 a n / (l r))``; ties go to the earliest split.
        """
        count_lookup = Dimension(
            counts_df.withColumnRenamed("phrase", "part"), ["lang", "part"]
        )
        splits_df = self._whole_phrases(counts_df).withColumn(
            "cut", explode(sequence(lit(1), size("words") - 1))
        )
        join_key_exprs = {
            "n": "''",
            "l": "array_join(slice(words, 1, cut), ' ')",
            "r": "array_join(slice(words, cut + 1, size(words)), ' ')",
        }
        for count_col, key_expr in join_key_exprs.items():
            keyed_df = splits_df.withColumn("part", expr(key_expr))
            joined_df = count_lookup.attach(
                keyed_df if count_lookup.is_small else materialize(keyed_df)
            )
            splits_df = joined_df.drop("part").withColumnRenamed("count", count_col)
        weakest_split = F.min(struct(expr(_SCORE_SQL).alias("score"), "cut", "l", "r"))
        scored_df = splits_df.groupBy("lang", "phrase", "a", "n").agg(
            weakest_split.alias("weakest")
        )
        return scored_df.select(
            "lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
        )

    def _whole_phrases(self, counts_df: DataFrame) -> DataFrame:
        """Return the multi-word phrases that are not fragments of a longer phrase.

        Checking one-word extensions is enough, since no longer extension can be more frequent.
        """
        phrases_df = counts_df.selectExpr(
            "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
        )
        subphrases_expr = "transform(array(1, 2), at -> array_join(slice(words, at, size(words) - 1), ' '))"
        extension_counts_df = (
            phrases_df.filter("size(words) > 2")
            .select("lang", "a", explode(expr(subphrases_expr)).alias("phrase"))
            .groupBy("lang", "phrase")
            .agg(F.max("a").alias("longer"))
        )
        return (
            phrases_df.filter("size(words) > 1")
            .join(extension_counts_df.hint("merge"), ["lang", "phrase"], "left")
            .filter(100 * coalesce("longer", lit(0)) < self.fragment_percent * col("a"))
            .drop("longer")
        )
