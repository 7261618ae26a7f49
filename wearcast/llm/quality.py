"""Filter out documents whose text statistics are outliers for their language and source.

Two base rules first reject texts that are too short or too repetitive. The rest are converted to
feature vectors. A robust location and covariance estimate (``mcd``) is fitted per language and
source, and outliers are rejected by Mahalanobis distance. The sampling noise of a group's texts
sets a floor on its spread. Only counts are materialized and aggregated for the estimates, and each
document is then scored within its existing partition.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from wearcast.functions.columns import texts
from wearcast.llm import mcd
from wearcast.llm.text import utf8
from wearcast.operators.joins import Dimension, lookup
from wearcast.session import materialize
from wearcast.validation import require_columns

SYMBOLS = b"#*$%&|<>"

# Grouping levels at which estimates are fitted, from most to least specific.
SCOPES = {"source": ("lang", "source"), "language": ("lang",), "corpus": ()}

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_letters", "n_capitals")


def _anscombe_transform(
    numerator: str, denominator: str, trials: str | None = None
) -> tuple[str, str]:
    """Return SQL for the Anscombe arcsine transform of a proportion and its standard error.

    The standard error depends only on the number of trials.
    """
    transformed = f"asin(sqrt(({numerator} + 3 / 8) / ({denominator} + 3 / 4)))"
    return transformed, f"1 / sqrt(4 * {trials or denominator} + 2)"


# (feature, standard error) pairs. Words repeat in whole lines, so that feature uses lines as trials.
COORDINATES = (
    ("ln(word_chars / n_words)", "1 / sqrt(word_chars)"),
    _anscombe_transform("n_symbols", "word_chars"),
    _anscombe_transform("word_chars - n_letters", "word_chars"),
    _anscombe_transform("n_capitals", "n_letters"),
    _anscombe_transform("n_dup_lines", "n_lines"),
    _anscombe_transform("n_repeat_words", "n_words", trials="n_lines"),
)


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    if len(words) < 4:
        return 0
    first_seen: dict[tuple, int] = {}
    trigram_ids = np.fromiter(
        map(first_seen.setdefault, zip(words, words[1:], words[2:]), count()), int
    )
    is_repeated = np.bincount(trigram_ids)[trigram_ids] > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=128).tolist()
    non_ascii = Counter(
        text.translate(None, bytes(range(128))).decode(errors="replace")
    )
    n_capitals = sum(byte_counts[ord("A") : ord("Z") + 1])
    n_letters = n_capitals + sum(byte_counts[ord("a") : ord("z") + 1])
    return (
        len(words),
        sum(byte_counts[:128])
        - byte_counts[0x20]
        - sum(byte_counts[0x09:0x0E])
        + non_ascii.total(),
        sum(byte_counts[symbol] for symbol in SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        n_letters + sum(n for char, n in non_ascii.items() if char.isalpha()),
        n_capitals + sum(n for char, n in non_ascii.items() if char.isupper()),
    )


def text_counts(text: str | Column) -> Column:
    """Return a struct of ``COUNTS`` for the full text. All counts are 0 for null or blank text.

    ``word_chars`` counts code points within words. Blank lines are ignored, and ``n_dup_lines``
    counts lines that duplicate an earlier line. ``n_repeat_words`` counts words covered by a
    repeated trigram, including its first occurrence.
    """

    @arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>")
    def compute_batch_counts(batch: pa.Array) -> pa.Array:
        counts = np.array([_compute_counts(text.as_py()) for text in batch], np.int64)
        return pa.StructArray.from_arrays(
            list(counts.reshape(-1, len(COUNTS)).T), COUNTS
        )

    return compute_batch_counts(utf8(text))


def _scope_ids() -> Column:
    """Return an array of the document's hashed group keys, one for each of the ``SCOPES``."""
    ids = (xxhash64(to_json(struct(lit(len(keys)), *keys))) for keys in SCOPES.values())
    return array(*ids).alias("scopes")


@dataclass(frozen=True)
class QualityRules:
    """Quality filtering rules for documents ``(doc_id, text, lang, source)``.

    ``support`` is the fraction of a group used for its estimate; the rest can be outliers without
    affecting it. ``confidence`` is the fraction of a normally distributed group within the cutoff.
    Groups with fewer than ``min_documents`` fall back to the language-level estimate, then to the
    corpus-level one. If the corpus is also too small, only the base rules apply.

    Null or blank texts fail the base rules. A null language or source forms a separate group.
    Duplicate rows count separately and get the same result, and IDs do not affect it. Empty input
    produces empty output.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    confidence: float = 0.9999
    min_documents: int = 50

    def __post_init__(self):
        if not (
            0.5 <= self.support <= 1 and 0 < self.confidence < 1 and self.min_words > 0
        ):
            raise ValueError(
                "Need 0.5 <= support <= 1, 0 < confidence < 1 and min_words > 0"
            )

    def _with_vectors(self, doc_counts: DataFrame) -> DataFrame:
        """Flatten ``counts`` and add ``base_failed``, plus ``vector`` and ``noise`` if it is false."""
        failed = (col("n_words") < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * col("n_words")
        )
        vector = when(~failed, array(*(mcd.quantize(expr(x)) for x, _ in COORDINATES)))
        noise = when(~failed, array(*(expr(std_error) for _, std_error in COORDINATES)))
        df = doc_counts.select("*", "counts.*")
        return df.withColumns({"base_failed": failed, "vector": vector, "noise": noise})

    def _measured(self, docs: DataFrame) -> DataFrame:
        require_columns(docs, ["doc_id", "text", "lang", "source"], "the documents")
        doc_counts = docs.select(
            "doc_id", _scope_ids(), text_counts("text").alias("counts")
        )
        return self._with_vectors(materialize(doc_counts))

    def _estimates(self, features: DataFrame) -> Dimension:
        """Fit estimates and select the most specific one available per language and source."""
        passed = features.filter("NOT base_failed")
        samples = passed.select(explode("scopes").alias("scope"), "vector", "noise")
        estimates = mcd.fit(samples, len(COORDINATES), self.support, self.min_documents)
        groups = passed.select("scopes").distinct()
        candidates = groups.select(
            "scopes", posexplode("scopes").alias("level", "scope")
        )
        most_specific = F.min(struct("level", "centre", "floors", "whitener")).alias(
            "estimate"
        )
        selected = (
            lookup(candidates, estimates, ["scope"])
            .groupBy("scopes")
            .agg(most_specific)
        )
        return Dimension(selected.select("scopes", "estimate.*"), ["scopes"])

    def _with_verdicts(self, df: DataFrame) -> DataFrame:
        """Add ``distance`` and ``kept`` using each row's feature vector and group estimate.

        Texts shorter than the group median are noisier, so their distance is scaled down to match.
        """
        cutoff = mcd.chi_square_quantile(self.confidence, len(COORDINATES)) ** 0.5
        is_inlier = coalesce(col("distance") <= cutoff, lit(True))
        noise_ratio = expr("greatest(noise[0] / floors[0], 1)")
        df = df.withColumn(
            "distance", sqrt(mcd.squared_distance(len(COORDINATES))) / noise_ratio
        )
        return df.withColumn("kept", ~col("base_failed") & is_inlier)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``distance`` per row.

        ``judged_among`` is the scope of the estimate used. It and ``distance`` are null when no
        estimate applies. All other columns are dropped.
        """
        features = self._measured(docs)
        scored = self._with_verdicts(self._estimates(features).attach(features, "left"))
        scope = when(~col("base_failed"), texts(SCOPES)[col("level")]).alias(
            "judged_among"
        )
        return scored.select(
            "doc_id", *BASE_COUNTS, "base_failed", "kept", "distance", scope
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``judge`` marks as ``kept``, preserving all input columns.

        Text counts are recomputed because joining to the results would shuffle every text once the
        rejected set is too large to broadcast.
        """
        estimates = self._estimates(self._measured(docs))
        df = estimates.attach(
            docs.select(struct("*").alias("doc"), _scope_ids()), "left"
        )
        doc_counts = df.withColumn("counts", text_counts("doc.text"))
        scored = self._with_verdicts(self._with_vectors(doc_counts))
        # Avoid a filter: predicate pushdown would copy the vector expression into each distance term.
        return scored.select(inline(when(col("kept"), array("doc"))))
