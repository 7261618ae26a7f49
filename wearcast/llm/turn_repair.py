"""Repair conversations with blank, duplicate, truncated or out-of-order turns.

Texts stay in Spark; only one compact symbol per turn is passed to the ``repair_tables`` lookup
tables. Long conversations are repaired in chunks, with the same edits as if processed whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from wearcast.functions import sql
from wearcast.llm import repair_tables as tables
from wearcast.llm.batches import arrow_schema, map_rows, broadcast_object
from wearcast.llm.repair_tables import BlockTables, EditCosts
from wearcast.llm.stretches import (
    CHUNK_KEYS,
    StatePropagator,
    split_by_length,
    conversation,
)
from wearcast.llm.text import null_to_empty
from wearcast.operators.joins import lookup
from wearcast.operators.ordering import with_row_number
from wearcast.session import materialize
from wearcast.validation import require_columns

FAULTS = ("blank", "duplicate", "truncated")
LEGAL_PAIRS = ("su", "ua", "au")
SENTENCE_ENDS = (".", "!", "?")
WHITE_SPACE = " \t\n\x0b\x0c\r"

REPORT_SCHEMA = """
    conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint,
    cost bigint, audit string, repaired_sha256 string
"""

# Boundary conditions for a full conversation: the initial state and the terminal cost vector.
_BOUNDARY_STATES = {"state": tables.START, "behind": tables.AT_END}

_SYMBOLS = f"""
    transform(turns, t -> CASE WHEN t.fault IN ('blank', 'duplicate') THEN {tables.UNUSABLE} ELSE
        coalesce(nullif(array_position(split('{tables.INITIALS}', ''), left(t.role, 1)), 0) - 1,
            {tables.OTHER_ROLE})
        + if(t.fault IS NULL, 0, {tables.TRUNCATED}) END)
"""


@dataclass(frozen=True)
class TurnRepair:
    """Finds and applies the minimum-cost edits that make each conversation valid.

    ``block_turns`` is the block length of the precomputed tables. ``stretch_turns`` limits the
    number of turns, or chunk summaries, collected into one row. Neither affects the results.
    """

    costs: EditCosts = EditCosts()
    block_turns: int = 3
    stretch_turns: int = 512

    def __post_init__(self) -> None:
        if not 1 <= self.block_turns <= 4 or self.stretch_turns < 2:
            raise ValueError(f"Settings out of range: {self}")

    def repair(self, turns: DataFrame) -> DataFrame:
        """Repair ``(conv_id, turn, role, text)`` rows, returning one row per conversation chunk.

        ``stretch`` is the chunk index; a short conversation is a single chunk. ``turns`` lists the
        input rows, each with its first matching ``fault``: *blank*, *duplicate* (role and text seen
        earlier) or *truncated* (no sentence-ending punctuation). The first two must be deleted.
        ``audit`` encodes the edit script (Keep, Rerole, Delete or Insert) with the lowest ``cost``,
        breaking ties lexicographically. ``repaired`` lists the resulting roles and texts. Roles are
        identified by their first letter, and inserted turns have empty text.

        Rows are ordered by ``turn`` (nulls first), then role and text, so a repeated row is flagged
        as a duplicate. Null roles and texts are treated as empty, and rows with a null ``conv_id``
        form one conversation. Texts are never truncated, other columns are ignored, and empty input
        returns no rows.
        """
        require_columns(turns, ["conv_id", "turn", "role", "text"], "the conversations")
        block_tables = broadcast_object(
            turns, BlockTables(self.costs, self.block_turns)
        )
        rows = turns.select(
            conversation(),
            col("turn").cast("long").alias("turn"),
            null_to_empty("role").alias("role"),
            null_to_empty("text").alias("text"),
        )
        short_df, long_df, max_turns = split_by_length(rows, self.stretch_turns)
        chunks = _to_single_chunks(short_df)
        if max_turns:
            chunks = chunks.unionByName(self._divided(long_df, max_turns, block_tables))
        return _apply_edits(chunks, block_tables)

    def _divided(
        self, rows: DataFrame, max_turns: int, block_tables: Broadcast
    ) -> DataFrame:
        """Split long conversations into chunks and propagate boundary states between them."""
        numbered = with_row_number(rows, ["conversation"], ["turn", "role", "text"])
        numbered = materialize(numbered.withColumn("digest", sha2("text", 256)))
        dedup_keys = ["conversation", "role", "digest"]
        stats = numbered.groupBy(dedup_keys).agg(
            F.min("place").alias("first"), count("*").alias("n")
        )
        flagged = lookup(
            numbered, stats.filter("n > 1"), dedup_keys, "left"
        ).withColumns(
            {
                "is_repeat": col("place") > col("first"),
                "stretch": expr(f"(place - 1) div {self.stretch_turns}"),
                "n_stretches": expr(f"(group_size - 1) div {self.stretch_turns} + 1"),
            }
        )
        chunks = materialize(_collect_turns(flagged, *CHUNK_KEYS, "n_stretches"))
        propagator = StatePropagator(
            _BOUNDARY_STATES, tables.chained, tables.borders_of, self.stretch_turns
        )
        max_chunks = -(-max_turns // self.stretch_turns)
        return propagator.through(
            chunks,
            max_chunks,
            lambda symbols: block_tables.value.effect(symbols),
            _SYMBOLS,
        )


def _collect_turns(rows: DataFrame, *keys: str) -> DataFrame:
    """Collect each chunk's sorted ``turns`` with their faults. Duplicates follow the original."""
    last_char = right(rtrim("text", lit(WHITE_SPACE)), lit(1))
    is_duplicate = coalesce("is_repeat", lit(False))
    fault = (
        when(last_char == "", "blank")
        .when(is_duplicate, "duplicate")
        .when(~last_char.isin(*SENTENCE_ENDS), "truncated")
    )
    turn = struct(
        "turn", "role", "text", is_duplicate.alias("is_repeat"), fault.alias("fault")
    )
    ordered = transform(
        sort_array(collect_list(turn)), lambda t: t.dropFields("is_repeat")
    )
    return rows.groupBy(*keys).agg(ordered.alias("turns"))


def _to_single_chunks(rows: DataFrame) -> DataFrame:
    """Collect each short conversation into a single chunk, using one shuffle."""
    window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    flagged = rows.repartition("conversation").withColumn(
        "is_repeat", row_number().over(window) > 1
    )
    chunk_defaults = {"stretch": 0, "n_stretches": 1, **_BOUNDARY_STATES}
    constants = {
        name: lit(value).cast("long") for name, value in chunk_defaults.items()
    }
    return _collect_turns(flagged, "conversation").withColumns(constants)


def _apply_edits(chunks: DataFrame, block_tables: Broadcast) -> DataFrame:
    schema = StructType.fromDDL(
        "cost bigint, audit string, picks array<struct<place: int, role: string>>"
    )
    arrow_type = pa.struct(arrow_schema(chunks, schema))

    def build_edit_script(
        symbols: list[int], state: int, suffix_costs: int | None
    ) -> tuple:
        cost, steps = block_tables.value.trace(symbols, state, suffix_costs)
        turn_indices = iter(range(len(symbols)))
        indexed_steps = [
            (None if step.edit == "I" else next(turn_indices), step) for step in steps
        ]
        output_turns = [
            (index, step.role) for index, step in indexed_steps if step.edit != "D"
        ]
        return cost, "".join(step.edit for step in steps), output_turns

    @arrow_udf(schema)
    def edit_script_udf(
        symbols: pa.Array, states: pa.Array, suffix_costs: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (symbols, states, suffix_costs))
        return pa.array(list(map(build_edit_script, *columns)), arrow_type)

    suffix_costs = expr("if(stretch + 1 < n_stretches, behind, NULL)")
    repaired = """
        transform(script.picks, pick -> struct(
            coalesce(pick.role, turns[pick.place].role) AS role,
            coalesce(turns[pick.place].text, '') AS text))
    """
    edit_script = edit_script_udf.asNondeterministic()(
        expr(_SYMBOLS), "state", suffix_costs
    )
    return chunks.withColumn("script", edit_script).selectExpr(
        "conversation.id AS conv_id",
        *("stretch", "n_stretches", "turns", "script.cost", "script.audit"),
        f"{repaired} AS repaired",
    )


def repaired_turns(chunks: DataFrame) -> DataFrame:
    """Explode repaired chunks into ``(conv_id, turn, role, text)`` rows, numbering turns from 0."""
    single_chunk_turns = chunks.filter("n_stretches = 1").selectExpr(
        "conv_id", "posexplode(repaired) AS (turn, said)"
    )
    multi_chunk_turns = chunks.filter("n_stretches > 1").selectExpr(
        "conv_id", "stretch", "posexplode(repaired) AS (step, said)"
    )
    numbered = with_row_number(multi_chunk_turns, ["conv_id"], ["stretch", "step"])
    turns = single_chunk_turns.union(
        numbered.selectExpr("conv_id", "place - 1", "said")
    )
    return turns.select("conv_id", "turn", "said.*")


def _merged(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Aggregate sorted chunks per conversation, adding gaps and invalid pairs at the boundaries."""
    for conv_id, chunks in groupby(rows, itemgetter(0)):
        totals = 0
        audits = []
        digest = hashlib.sha256()
        previous = None
        separator = b""
        for _, _, is_single_chunk, first, last, counts, audit, content in chunks:
            totals += np.array(counts)
            if previous and previous["turn"] is not None:
                totals[0] += max(first["turn"] - previous["turn"] - 1, 0)
            if previous:
                totals[-2] += previous["initial"] + first["initial"] not in LEGAL_PAIRS
            if content and not is_single_chunk:
                digest.update(separator + content)
                separator = b"\n"
            audits.append(audit)
            previous = last
        hex_digest = content.decode() if is_single_chunk else digest.hexdigest()
        yield conv_id, *totals.tolist(), "".join(audits), hex_digest


def repair_report(chunks: DataFrame) -> DataFrame:
    """Report each conversation's fault counts, edit script and a digest of the repaired result.

    ``gaps`` counts missing turn numbers between the first and last turn, ignoring nulls, and
    ``illegal`` counts adjacent role pairs not in ``LEGAL_PAIRS``. The digest is the SHA-256 of the
    repaired ``role:text`` lines. Single-chunk conversations are hashed before the shuffle. Partial
    SHA-256 digests can't be merged, so longer conversations are hashed incrementally, in order.
    """

    def build_boundary_expr(position: int) -> str:
        turn = f"element_at(turns, {position})"
        return sql.struct({"turn": f"{turn}.turn", "initial": f"left({turn}.role, 1)"})

    turn_numbers = "array_distinct(array_compact(turns.turn))"
    role_pair = "left(get(turns, at - 1).role, 1) || left(t.role, 1)"
    counts = [
        f"coalesce(array_max(turns.turn) - array_min(turns.turn) + 1 - size({turn_numbers}), 0)",
        *(f"size(filter(turns, t -> t.fault = '{fault}'))" for fault in FAULTS),
        f"size(filter(turns, (t, at) -> {role_pair} NOT IN {LEGAL_PAIRS}))",
        "cost",
    ]
    lines = "array_join(transform(repaired, t -> t.role || ':' || t.text), '\\n')"
    content = f"binary(if(n_stretches = 1, sha2({lines}, 256), {lines}))"
    chunk_cols = ["conv_id", "stretch", "n_stretches = 1"]
    summaries = chunks.selectExpr(
        *chunk_cols,
        build_boundary_expr(1),
        build_boundary_expr(-1),
        sql.array(counts),
        "audit",
        content,
    )
    ordered = summaries.repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch"
    )
    return map_rows(ordered, _merged, REPORT_SCHEMA)
