"""Format conversations as training windows with a bounded token count.

Each turn is rendered as ``### role: text</turn>`` followed by a newline. Control strings inside
roles and texts are backslash-escaped, so only the chat template can open or close a turn.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, starmap
from operator import itemgetter

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    least,
    sequence,
    sort_array,
    struct,
    when,
)

from wearcast.llm.batches import map_rows, broadcast_object
from wearcast.llm.stretches import (
    CHUNK_KEYS,
    StatePropagator,
    split_by_length,
    conversation,
)
from wearcast.llm.text import null_to_empty
from wearcast.operators.ordering import with_row_number
from wearcast.session import materialize
from wearcast.validation import InputError, require_columns

SYSTEM, ASSISTANT = "system", "assistant"
TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Returns the token count of a formatted turn, given its role and text.
TurnCounter = Callable[[str, str], int]

_WINDOW_SCHEMA = """
    conv_id bigint, conversation_turns bigint, first_turn bigint, n_new int, n_repeated int,
    n_tokens bigint, text string, loss_spans array<struct<start:int,end:int>>
"""
DIGEST_SCHEMA = """
    conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint, n_windows bigint
"""


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's size and on how much recent history it may repeat.

    Very long conversations are distributed across tasks in segments of ``stretch_turns`` turns.
    The segment size does not affect the output.
    """

    max_tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512
    stretch_turns: int = 512

    def __post_init__(self):
        if not 0 <= self.history_turns < self.stretch_turns or self.stretch_turns < 2:
            raise ValueError(
                "Need 0 <= history_turns < stretch_turns, and stretch_turns >= 2"
            )


def escape(text: str) -> str:
    """Escape all control strings in the text; ``unescape`` is the inverse."""
    return re.sub("#(?=#)", r"#\\", text.replace("\\", "\\\\")).replace(
        "</turn>", "<\\/turn>"
    )


def unescape(text: str) -> str:
    """Drop the backslash before each escaped character."""
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(window: str) -> list[tuple[str, str]]:
    """Parse a formatted window into one ``(role, text)`` pair per turn."""
    *turns, remainder = window.split(TURN_END)
    headers = [
        re.match(rf"{TURN_START}((?:[^\\:]|\\.)*+){ROLE_END}", turn) for turn in turns
    ]
    if remainder or not all(headers):
        raise InputError(f"Not a formatted window: {window[:80]!r}")
    return [
        (unescape(header[1]), unescape(turn[header.end() :]))
        for header, turn in zip(headers, turns)
    ]


def _find_window_span(
    prefix_sums: Sequence[int], start: int, has_system: bool, budget: WindowBudget
) -> tuple[list[int], range, int]:
    """Return the repeated turns, new turns and remaining tokens of the window starting at ``start``.

    Both ends are found by binary search on the ``prefix_sums`` of the turns' token counts. History
    is trimmed to fit the first new turn, which is included even if it exceeds the budget.
    """
    n_pinned = int(has_system and start > 0)
    capacity = budget.max_tokens - prefix_sums[n_pinned]
    history_budget = min(
        budget.history_tokens, capacity - prefix_sums[start + 1] + prefix_sums[start]
    )
    earliest = max(n_pinned, start - budget.history_turns)
    history_start = bisect_left(
        prefix_sums, prefix_sums[start] - history_budget, earliest, start
    )
    end = (
        bisect_right(prefix_sums, prefix_sums[history_start] + capacity, start + 2) - 1
    )
    repeated_turns = [*range(n_pinned), *range(history_start, start)]
    return (
        repeated_turns,
        range(start, end),
        prefix_sums[history_start] + capacity - prefix_sums[end],
    )


def choose_spans(
    tokens: Sequence[int], start: int, has_system: bool, budget: WindowBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the repeated and new turn indices of each window, beginning at turn ``start``."""
    prefix_sums = [0, *accumulate(tokens)]
    while start < len(tokens):
        repeated_turns, new_turns, _ = _find_window_span(
            prefix_sums, start, has_system, budget
        )
        yield repeated_turns, new_turns
        start = new_turns.stop


def _compute_transition(
    budget: WindowBudget,
    offset: int,
    borrowed: int,
    has_system: bool,
    tokens: Sequence[int],
) -> tuple[int, list[tuple[int, ...]]]:
    """Return a segment's state transition: its token count, excluding overlap, and its exit states.

    There is one exit state for each turn that could start the segment's first window. It holds the
    cumulative token count through that turn, then the remaining tokens and first turn of the
    segment's last window. The first ``borrowed`` turns are overlap from earlier segments; the next
    one is at ``offset`` in the conversation.
    """
    prefix_sums = [0, *accumulate(tokens)]
    end_states = {}
    for start in reversed(range(borrowed, len(tokens))):
        _, new_turns, remaining = _find_window_span(
            prefix_sums, start, has_system, budget
        )
        end_states[start] = end_states.get(
            new_turns.stop, (remaining, offset + start - borrowed)
        )
    segment_sums = [total - prefix_sums[borrowed] for total in prefix_sums]
    candidate_starts = (
        i for i in sorted(end_states) if segment_sums[i] <= budget.max_tokens
    )
    return segment_sums[-1], [
        (segment_sums[i + 1], *end_states[i]) for i in candidate_starts
    ]


def _apply_transition(transition: tuple, room: int, opened: int) -> tuple[int, int]:
    """Advance the open window's state (remaining tokens, first turn) across one segment."""
    total_tokens, exit_states = transition
    if total_tokens <= room:
        return room - total_tokens, opened
    return exit_states[bisect_right(exit_states, room, key=itemgetter(0))][1:]


def _compose_transitions(max_tokens: int, effects: Sequence[tuple]) -> tuple:
    """Compose consecutive segments' transitions. Remaining tokens never exceed ``max_tokens``."""
    total_tokens, exit_states = effects[-1]
    for prev_tokens, prev_exits in effects[-2::-1]:
        shifted_exits = [
            (prev_tokens + cum_tokens, *state) for cum_tokens, *state in exit_states
        ]
        exit_states = [
            (cum_tokens, *_apply_transition((total_tokens, exit_states), *state))
            for cum_tokens, *state in prev_exits
        ] + shifted_exits
        del exit_states[bisect_right(exit_states, max_tokens, key=itemgetter(0)) + 1 :]
        total_tokens += prev_tokens
    return total_tokens, exit_states


def _propagate_states(
    effects: Sequence[tuple], room: int, opened: int
) -> Iterator[tuple[int, int]]:
    return accumulate(
        effects[:-1],
        lambda state, transition: _apply_transition(transition, *state),
        initial=(room, opened),
    )


def _compress_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Compress each run of a conversation's adjacent turns into one row to reduce shuffle size."""
    compressor = zstandard.ZstdCompressor(level=1)
    for conv_id, run in groupby(rows, itemgetter(0)):
        yield conv_id, compressor.compress(pickle.dumps([row[1:] for row in run]))


def _decompress_turns(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each conversation's id and ``(role, text)`` turns from sorted ``_compress_turns`` rows."""
    decompressor = zstandard.ZstdDecompressor()
    for conv_id, runs in groupby(rows, itemgetter(0)):
        turns = (
            turn
            for _, run in runs
            for turn in pickle.loads(decompressor.decompress(run))
        )
        yield conv_id, [
            row[2:] for row in sorted((turn[0] is None, *turn) for turn in turns)
        ]


def _format_turn(role: str, text: str) -> tuple[str, str, str]:
    return role, TURN_START + escape(role).replace(":", "\\:") + ROLE_END, escape(text)


def _render_window(
    turns: Sequence[tuple[str, str, str]],
    repeated_turns: Sequence[int],
    new_turns: range,
) -> tuple[str, list[tuple[int, int]]]:
    """Build a window's text and loss spans from each turn's role, header and escaped text."""
    parts, loss_spans, length = [], [], 0
    for i in [*repeated_turns, *new_turns]:
        role, header, body = turns[i]
        if role == ASSISTANT and body and i in new_turns:
            loss_spans.append((length + len(header), length + len(header) + len(body)))
        parts.append(header + body + TURN_END)
        length += len(parts[-1])
    return "".join(parts), loss_spans


def _pieces(
    turns: Sequence[tuple[str, str]],
    tokens: Sequence[int],
    spans: Iterable[tuple[list[int], range]],
) -> Iterator[tuple]:
    """Yield each span's first new turn, ``n_new``, ``n_repeated``, token count, text and loss spans."""
    formatted_turns = list(starmap(_format_turn, turns))
    for repeated_turns, new_turns in spans:
        n_tokens = sum(tokens[i] for i in [*repeated_turns, *new_turns])
        yield new_turns.start, len(new_turns), len(
            repeated_turns
        ), n_tokens, *_render_window(formatted_turns, repeated_turns, new_turns)


def _format_short_conversations(
    rows: DataFrame, count_turn_tokens: TurnCounter, budget: WindowBudget
) -> DataFrame:
    """Format short conversations as windows with a single shuffle."""

    def build_windows(compressed_rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in _decompress_turns(compressed_rows):
            tokens = list(starmap(count_turn_tokens, turns))
            spans = choose_spans(tokens, 0, turns[0][0] == SYSTEM, budget)
            yield from (
                (conv_id, len(turns), *window)
                for window in _pieces(turns, tokens, spans)
            )

    turns_df = rows.select("conversation.id", "turn", "role", "text")
    compressed_df = map_rows(turns_df, _compress_turns, "conv_id bigint, turns binary")
    return map_rows(
        compressed_df.repartition("conv_id").sortWithinPartitions("conv_id"),
        build_windows,
        _WINDOW_SCHEMA,
    )


def _build_segments(
    rows: DataFrame, count_turn_tokens: TurnCounter, budget: WindowBudget
) -> DataFrame:
    """Collect each segment's ``turns`` with token counts, led by its overlap with earlier segments."""

    @arrow_udf("bigint")
    def count_tokens_udf(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map(count_turn_tokens, roles.to_pylist(), texts.to_pylist()), pa.int64()
        )

    segment_size = budget.stretch_turns
    primary_segment = expr(f"(place - 1) div {segment_size}")
    overlap_segment = expr(f"(place - 1 + {budget.history_turns}) div {segment_size}")
    last_segment = expr(f"(group_size - 1) div {segment_size}")
    is_system = (col("place") == 1) & (col("role") == SYSTEM)
    last_target_segment = when(is_system, last_segment).otherwise(
        least(overlap_segment, last_segment)
    )
    turn = struct("place", "tokens", "role", "text")
    return materialize(
        with_row_number(
            rows, ["conversation"], [asc_nulls_last("turn"), "role", "text"]
        )
        .withColumn("tokens", count_tokens_udf.asNondeterministic()("role", "text"))
        .withColumn("stretch", explode(sequence(primary_segment, last_target_segment)))
        .groupBy(*CHUNK_KEYS, "group_size")
        .agg(
            count_if(primary_segment < col("stretch")).alias("borrowed"),
            any_value(col("stretch") * segment_size).alias("offset"),
            bool_or(is_system).alias("has_system"),
            sort_array(collect_list(turn)).alias("turns"),
        )
    )


def _divided(segments_df: DataFrame, max_turns: int, budget: WindowBudget) -> DataFrame:
    """Format long, segmented conversations as windows.

    Each segment receives the remaining tokens (``room``) and first turn (``opened``) of the window
    left open before it, and renders its own window fragments. These are then merged per window.
    """

    def render_fragments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (
            *conv_fields,
            room,
            opened,
            offset,
            borrowed,
            has_system,
            tokens,
            roles,
            texts,
        ) in rows:
            start = borrowed + bisect_right(list(accumulate(tokens[borrowed:])), room)
            spans = [([], range(borrowed, start))] * (start > borrowed)
            spans += choose_spans(tokens, start, has_system, budget)
            for turn_idx, *fragment in _pieces(list(zip(roles, texts)), tokens, spans):
                yield *conv_fields, (
                    opened if turn_idx < start else offset + turn_idx - borrowed
                ), *fragment, offset

    def merge_fragments(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, fragments in groupby(rows, itemgetter(0, 1, 2)):
            *counts, texts, fragment_spans, _ = zip(*(row[3:] for row in fragments))
            loss_spans = [
                (char_offset + span["start"], char_offset + span["end"])
                for char_offset, spans in zip(
                    accumulate(map(len, texts), initial=0), fragment_spans
                )
                for span in spans
            ]
            yield *key, *map(sum, counts), "".join(texts), loss_spans

    segment_size = budget.stretch_turns
    transition_cols = ["offset", "borrowed", "has_system", "turns.tokens"]
    compose_fn = partial(_compose_transitions, budget.max_tokens)
    transition_fn = partial(_compute_transition, budget)
    propagator = StatePropagator(
        {"room": -1, "opened": 0}, compose_fn, _propagate_states, segment_size
    )
    with_state_df = propagator.through(
        segments_df, -(-max_turns // segment_size), transition_fn, *transition_cols
    ).select(
        "conversation.id",
        "group_size",
        "room",
        "opened",
        *transition_cols,
        "turns.role",
        "turns.text",
    )
    window_keys = ["conv_id", "first_turn"]
    fragments_df = map_rows(
        with_state_df, render_fragments, f"{_WINDOW_SCHEMA}, offset bigint"
    ).repartition(*window_keys)
    return map_rows(
        fragments_df.sortWithinPartitions(*window_keys, "offset"),
        merge_fragments,
        _WINDOW_SCHEMA,
    )


def format_windows(
    turns_df: DataFrame,
    count_tokens: Callable[[str], int],
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Split conversations ``(conv_id, turn, role, text)`` into turn-aligned training windows.

    Every turn is new in exactly one window. Later windows begin with ``n_repeated`` turns: the
    initial system turn, if any, and as much history as the budget allows. ``loss_spans`` are the
    half-open code point ranges of the new assistant texts, so no text is trained on twice.
    ``first_turn`` is the zero-based index of the first of the ``n_new`` turns, and ``n_tokens`` is
    the sum of ``count_tokens`` over the formatted turns.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are separate
    turns, a null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Turns are never split: an oversized turn gets its own window, flagged
    ``over_budget``. Other columns are ignored, and empty input produces no windows.
    """
    require_columns(turns_df, ["conv_id", "turn", "role", "text"], "the conversations")
    counter_bc = broadcast_object(turns_df, count_tokens)

    def count_turn_tokens(role: str, text: str) -> int:
        return counter_bc.value("".join(_format_turn(role, text)[1:]) + TURN_END)

    content_cols = (null_to_empty(name).alias(name) for name in ("role", "text"))
    normalized_df = turns_df.select(conversation(), "turn", *content_cols)
    short_df, long_df, max_turns = split_by_length(normalized_df, budget.stretch_turns)
    windows_df = _format_short_conversations(short_df, count_turn_tokens, budget)
    if max_turns:
        windows_df = windows_df.union(
            _divided(
                _build_segments(long_df, count_turn_tokens, budget), max_turns, budget
            )
        )
    over_budget = (col("n_tokens") > budget.max_tokens).alias("over_budget")
    return windows_df.select(
        *windows_df.columns[:-2], over_budget, "text", "loss_spans"
    )


def _parse_windows(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conversation_turns, first_turn, n_repeated, text, loss_spans in rows:
        turns = parse_turns(text)[n_repeated:]
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in loss_spans
        )
        contents = ["".join(f"{role}\n{body}\n" for role, body in turns), loss_text]
        if is_whole := len(turns) == conversation_turns:
            contents = [
                hashlib.sha256(content.encode()).hexdigest() for content in contents
            ]
        yield conv_id, first_turn, is_whole, *contents, len(turns), len(loss_text), len(
            text
        )


def _compute_digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, windows in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = (0, 0, 0, 0)
        for _, _, is_whole, turns, loss, *counts in windows:
            turns_hash.update(turns.encode())
            loss_hash.update(loss.encode())
            totals = tuple(map(sum, zip(totals, (*counts, 1))))
        if not is_whole:
            turns = turns_hash.hexdigest()
            loss = loss_hash.hexdigest()
        n_turns, loss_chars, formatted_chars, n_windows = totals
        yield conv_id, n_turns, turns, loss_chars, loss, formatted_chars, n_windows


def conversation_digests(windows_df: DataFrame) -> DataFrame:
    """Parse formatted windows and hash each conversation's turns and loss span text.

    The digests verify that formatting lost no data and that no text is trained on twice.
    Single-window conversations are hashed before the shuffle. Partial SHA-256 hashes can't be
    merged, so the windows of longer conversations are hashed incrementally, in order.

    Each window must appear once, as produced by ``format_windows``, so the sort has no ties.
    Duplicate windows are counted again, other columns are ignored, and empty input gives no rows.
    """
    input_cols = [
        "conv_id",
        "conversation_turns",
        "first_turn",
        "n_repeated",
        "text",
        "loss_spans",
    ]
    parsed_df = map_rows(
        windows_df.select(*input_cols),
        _parse_windows,
        "conv_id bigint, first_turn bigint, is_whole boolean, turns string, loss string,"
        " n_turns bigint, loss_chars bigint, formatted_chars bigint",
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_rows(sorted_df, _compute_digests, DIGEST_SCHEMA)
