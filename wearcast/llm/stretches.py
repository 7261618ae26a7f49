"""Propagate state through conversations that are too long for one task.

A long conversation is split into chunks, indexed by the ``stretch`` column. Each chunk is
summarized by its *effect*: its transition for every possible input state. Effects are composed in a
tree reduction and states are then propagated back down, so no task needs more than one group at once.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from wearcast.llm.batches import map_rows
from wearcast.operators.joins import Dimension
from wearcast.session import materialize

CHUNK_KEYS = ["conversation", "stretch"]


def conversation() -> Column:
    """Wrap ``conv_id`` in a struct to make a null-safe join key."""
    return struct(col("conv_id").cast("long").alias("id")).alias("conversation")


def split_by_length(
    turns: DataFrame, max_turns: int
) -> tuple[DataFrame, DataFrame, int]:
    """Split conversations into those with at most ``max_turns`` turns and those with more.

    Return the rows of each, and the maximum length of the long conversations (0 if there are none).
    """
    lengths = turns.groupBy("conversation").count()
    oversized = Dimension(lengths.filter(col("count") > max_turns), ["conversation"])
    if max_length := oversized.rows.agg(F.max("count")).first()[0]:
        return (
            oversized.attach(turns, "left_anti"),
            oversized.attach(turns, "left_semi"),
            max_length,
        )
    return turns, turns.limit(0), 0


def _map_chunks(df: DataFrame, func: Callable, fields: str) -> DataFrame:
    return map_rows(
        df, func, f"conversation struct<id: bigint>, stretch bigint, {fields}"
    )


@dataclass(frozen=True)
class StatePropagator:
    """Propagate integer state columns across the chunks of a conversation.

    ``outermost`` maps each state column to its value for a whole conversation. ``chain`` composes
    consecutive effects. ``hand_down`` takes a group's effects and the group's state, and returns
    the state of each member.
    """

    outermost: dict[str, int]
    chain: Callable[[list], object]
    hand_down: Callable[..., Iterable[tuple]]
    fan_in: int

    def through(
        self, chunks: DataFrame, max_chunks: int, effect_fn: Callable, *inputs: str
    ) -> DataFrame:
        """Add the state columns to materialized ``chunks``.

        Chunks are indexed from 0, with at most ``max_chunks`` per conversation. ``effect_fn``
        computes one chunk's effect from the SQL expressions in ``inputs``.
        """

        def compute_effects(rows: Iterator[tuple]) -> Iterator[tuple]:
            return ((*row[:2], pickle.dumps(effect_fn(*row[2:]))) for row in rows)

        projected = chunks.selectExpr(*CHUNK_KEYS, *inputs)
        effects = _map_chunks(projected, compute_effects, "effect binary")
        return chunks.join(self._carried(effects, max_chunks).hint("merge"), CHUNK_KEYS)

    def _carried(self, effects: DataFrame, max_chunks: int) -> DataFrame:
        def compose_effects(rows: Iterator[tuple]) -> Iterator[tuple]:
            for *key, pickled_effects in rows:
                yield *key, pickle.dumps(
                    self.chain(list(map(pickle.loads, pickled_effects)))
                )

        def propagate_states(rows: Iterator[tuple]) -> Iterator[tuple]:
            for key, group_id, pickled_effects, *parent_state in rows:
                states = self.hand_down(
                    list(map(pickle.loads, pickled_effects)), *parent_state
                )
                yield from (
                    (key, i, *state)
                    for i, state in enumerate(states, group_id * self.fan_in)
                )

        group_id = expr(f"stretch div {self.fan_in}").alias("stretch")
        sorted_effects = sort_array(collect_list(struct("stretch", "effect")))["effect"]
        groups = effects.groupBy("conversation", group_id).agg(
            sorted_effects.alias("effects")
        )
        if max_chunks <= self.fan_in:
            with_state = groups.select(
                "*", *(lit(value).alias(name) for name, value in self.outermost.items())
            )
        else:
            groups = materialize(groups)
            parent_effects = _map_chunks(groups, compose_effects, "effect binary")
            parent_states = self._carried(parent_effects, -(-max_chunks // self.fan_in))
            with_state = groups.join(parent_states.hint("merge"), CHUNK_KEYS)
        return _map_chunks(
            with_state,
            propagate_states,
            ", ".join(f"{name} bigint" for name in self.outermost),
        )
