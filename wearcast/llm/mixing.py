"""Mixing sources to target weights, exact to the word, in built-in functions only.

A source is repeated for as many whole epochs as its budget holds. For the rest, its documents are
put in a hash-random order and taken until the budget is spent; the one that crosses it is cut. The
order is range-partitioned and summed with carries, so that no source is sorted by one task, and
only sizes and keys are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    when,
)

from wearcast.functions.columns import SEED, double_array, seeded_hash
from wearcast.llm.text import SPACES, WORD, words
from wearcast.operators.joins import Dimension, lookup
from wearcast.operators.ordering import with_row_number, running_totals
from wearcast.session import materialize
from wearcast.validation import require_columns


def _source_key() -> Column:
    """The source as a join key under which null is a source like any other."""
    return struct(col("source").cast("string").alias("name")).alias("source_key")


def _words_within_budget(budget: str) -> Column:
    """How many of a document's words still fit, given the running total of sizes."""
    left = col(budget) - (col("words_so_far") - col("size"))
    return greatest(least(left, col("size")), lit(0))


def _truncate_to_words(text: Column, count: Column) -> Column:
    """The text up to the end of its ``count``-th word."""
    pieces = regexp_extract_all(text, lit(rf"\G[{SPACES}]*+{WORD}"), 0)
    return array_join(F.slice(pieces, 1, count.cast("int")), "")


@dataclass(frozen=True)
class Mixture:
    """How documents ``(doc_id, source, text)`` are mixed. Sizes are numbers of words.

    ``weights`` maps sources to weights, with 0 for those that it doesn't name. A sequence is dealt
    out again and again to the sources in code point order, null last. The mix holds ``share``
    times the words of the corpus. No source gets more than ``max_epochs`` times its size; the
    excess goes to the others by weight.

    A null source is a source of its own, and a null or blank text has size 0 and is never taken.
    Repeated rows count separately, and null ids are ids like any other. An empty table gives an
    empty mix. The outcome depends on the rows and the seed, never on their order.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = SEED

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and no negative weight, share or epochs"
            )

    def _ticket(self) -> Column:
        return seeded_hash("doc_id", "text", seed=self.seed).alias("ticket")

    def _weighted(self, sources: DataFrame) -> DataFrame:
        name = col("source_key.name")
        if isinstance(self.weights, Mapping):
            weight = when(lit(False), 0.0)
            for source, value in self.weights.items():
                weight = weight.when(name.eqNullSafe(source), float(value))
            return sources.withColumn("weight", weight.otherwise(0.0))
        turn = ((col("place") - 1) % len(self.weights)).cast("int")
        weight = get(double_array(self.weights), turn).alias("weight")
        return with_row_number(sources, [], [name.asc_nulls_last()]).select(
            *sources.columns, weight
        )

    def _targets(self, sized: DataFrame) -> DataFrame:
        """Each source's ``target``: its weight times one common level, but at most its cap.

        Sources reach their caps in the order of cap per weight. Capping all before some source and
        sharing the rest gives a level, and the highest of these levels spends the whole budget.
        """
        sources = materialize(
            sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
        )
        cap = col("source_size") * self.max_epochs
        weight = col("weight")
        filled = running_totals(
            materialize(self._weighted(sources)),
            [],
            [try_divide(cap, weight).asc_nulls_last(), "source_key"],
            {"size": col("source_size"), "cap": cap, "weights": weight},
        )
        rest = col("size_total") * self.share - (col("cap_so_far") - cap)
        sharing = col("weights_total") - col("weights_so_far") + weight
        level = filled.agg(F.max(when(weight > 0, rest / sharing))).first()[0] or 0.0
        target = least(cap.cast("double"), weight * level).alias("target")
        return filled.select("source_key", "source_size", target)

    def plan(self, docs: DataFrame) -> DataFrame:
        """How many words the mix takes of each document, one row for each; no other column passes.

        ``taken`` is ``epochs`` times the ``size``, plus ``extra`` words in the last, partial epoch,
        which goes by ``ticket``. A source's taken words add up to its rounded ``target``.
        """
        require_columns(docs, ["doc_id", "source", "text"], "the documents")
        size = F.size(words("text")).cast("long").alias("size")
        sized = materialize(docs.select("doc_id", _source_key(), self._ticket(), size))
        budgets = self._targets(sized).selectExpr(
            "*",
            "bigint(round(target)) div greatest(source_size, 1) AS epochs",
            "bigint(round(target)) % greatest(source_size, 1) AS remainder",
        )
        summed = running_totals(
            lookup(sized, budgets, ["source_key"]),
            ["source_key"],
            ["ticket", "doc_id", "size"],
            {"words": col("size")},
        )
        extra = _words_within_budget("remainder")
        return summed.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("epochs") * col("size") + extra).alias("taken"),
            col("source_key.name").alias("source"),
            "epochs",
            extra.alias("extra"),
            "ticket",
        )

    def apply(self, docs: DataFrame, epoch_column: str | None = None) -> DataFrame:
        """The mix itself: each document once for every epoch that takes it, with all its columns.

        The plan is reduced to one cut per source, which each document compares with its own ticket.
        ``epoch_column`` names a column, new or replaced, for the epoch's number from 0.
        """
        by_ticket = self.plan(docs).groupBy(_source_key(), "epochs", "ticket")
        cuts = Dimension(
            by_ticket.agg(F.sum("extra").alias("extra"))
            .groupBy("source_key", "epochs")
            .agg(F.max(when(col("extra") > 0, struct("ticket", "extra"))).alias("cut")),
            ["source_key"],
        )
        worded = docs.filter(col("text").rlike(WORD))
        rows = cuts.attach(
            worded.select(struct("*").alias("doc"), _source_key(), self._ticket())
        )

        copies = col("epochs") + when(col("ticket") < col("cut.ticket"), 1).otherwise(0)
        epochs = when(copies > 0, sequence(lit(0), copies - 1))
        whole = rows.select("doc", explode(epochs).alias("epoch"))

        # Repeated rows share a ticket, so those at the cut share its words in turn.
        at_cut = rows.filter("ticket = cut.ticket").withColumn(
            "size", F.size(words("doc.text"))
        )
        order = ["doc.doc_id", "size"]
        last = running_totals(
            materialize(at_cut), ["source_key"], order, {"words": col("size")}
        )
        extra = _words_within_budget("cut.extra")
        shortened = col("doc").withField(
            "text", _truncate_to_words(col("doc.text"), extra)
        )
        mixed = whole.union(last.filter(extra > 0).select(shortened, "epochs"))
        if epoch_column:
            mixed = mixed.withColumn(
                "doc", col("doc").withField(epoch_column, col("epoch"))
            )
        return mixed.select("doc.*")
