"""Test that chat windows respect the token budget, drop no turns and repeat no training targets.

All conversations are synthetic.
"""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import nulls_last, prose, with_conflicting_columns
from tests.support import create_df, collect_sorted
from wearcast.llm import bpe, chat, queries, queries_sql
from wearcast.llm.chat import WindowBudget
from wearcast.llm.token_counts import BYTE_RANKS, TokenCounter
from wearcast.sources.tables import read_table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
SPECIAL_STRINGS = [
    "\\",
    "#",
    "###",
    "### user: ",
    "</turn>",
    "</turn>\n",
    "<\\/turn>",
    "\n",
    ":",
    "é",
]


def expected_digests(rows):
    """Return each conversation's turn count, turns digest, and loss text length and digest."""
    digests = {}
    for conv_id in {row[0] for row in rows}:
        turns = [
            (nulls_last(n), role or "", text or "")
            for c, n, role, text in rows
            if c == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        turns_digest, loss_digest = (
            hashlib.sha256(x.encode()).hexdigest() for x in (transcript, loss_text)
        )
        digests[conv_id] = (len(turns), turns_digest, len(loss_text), loss_digest)
    return digests


def collect_digests(windows):
    return {row[0]: row[1:5] for row in chat.conversation_digests(windows).collect()}


def make_conversation(conv_id, n_turns):
    roles = ["system", *["user", "assistant"] * n_turns]
    word_counts = random.Random(conv_id).choices(range(1, 12), k=n_turns)
    return [
        (conv_id, 10 * n, roles[n], prose(n, word_counts[n])) for n in range(n_turns)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(SPECIAL_STRINGS), max_size=10).map("".join))
def test_escape_removes_delimiters_and_round_trips(text):
    escaped = chat.escape(text)
    assert "##" not in escaped and "</turn>" not in escaped
    assert chat.unescape(escaped) == text


def test_token_counter_matches_encoder_and_handles_long_inputs():
    count_tokens = TokenCounter(bpe.vocabulary_path(BYTE_RANKS))
    encoder = bpe.Tokenizer(bpe.vocabulary_path(bpe.BYTE_VOCABULARY))
    for text in [
        "",
        "It's 42 \t😀?!  x\n\ny ",
        *SPECIAL_STRINGS,
        prose(1, 300),
        prose(2, 300) * 200,
    ]:
        assert count_tokens(text) == encoder.count(text)
    assert count_tokens("a" + " " * 1_200_000 + "b") == 1_200_001


def test_choose_spans_matches_hand_computed_example():
    budget = WindowBudget(max_tokens=20, history_turns=2, history_tokens=8)
    assert list(chat.choose_spans([3, 5, 5, 4, 4, 6, 16, 30, 2], 0, True, budget)) == [
        ([], range(0, 4)),
        ([0, 3], range(4, 6)),
        ([0], range(6, 7)),
        ([0], range(7, 8)),
        ([0], range(8, 9)),
    ]


def test_long_conversation_yields_valid_windows_across_partitions(scattered):
    rows = make_conversation(1, 400)
    budget = WindowBudget(
        max_tokens=400, history_turns=2, history_tokens=300, stretch_turns=25
    )
    windows = chat.format_windows(
        create_df(scattered, TURNS_SCHEMA, rows[::-1]), len, budget
    )
    window_rows = windows.withColumn("task", spark_partition_id()).collect()
    assert len({window.task for window in window_rows}) >= 4

    turns, offset = [row[2:] for row in rows], 0
    for window in sorted(window_rows, key=lambda window: window.first_turn):
        new_turns = turns[offset : offset + window.n_new]
        context_turns = [turns[0], *turns[offset - 2 : offset]] if offset else []
        assert (window.first_turn, window.conversation_turns) == (offset, 400)
        assert chat.parse_turns(window.text) == context_turns + new_turns
        assert window.n_tokens == len(window.text) <= 400
        targets = [window.text[start:end] for start, end in window.loss_spans]
        assert targets == [text for role, text in new_turns if role == "assistant"]
        offset += window.n_new
    assert offset == 400 and collect_digests(windows) == expected_digests(rows)


@pytest.mark.parametrize(
    ("max_tokens", "stretch_turns"), [(120, 7), (900, 4), (128_000, 100)]
)
def test_windows_are_independent_of_chunk_size(spark, max_tokens, stretch_turns):
    turns = create_df(
        spark,
        TURNS_SCHEMA,
        make_conversation(1, 600)
        + make_conversation(2, 90)[1:]
        + make_conversation(3, 4),
    )

    def collect_windows(chunk_size):
        return collect_sorted(
            chat.format_windows(
                turns, len, WindowBudget(max_tokens, 3, 150, chunk_size)
            )
        )

    assert collect_windows(stretch_turns) == collect_windows(1_000)


@pytest.mark.parametrize("stretch_turns", [3, 512])
def test_edge_case_rows_round_trip(spark, stretch_turns):
    rows = [
        *[
            (1, n, "assistant", text)
            for n, text in enumerate([*SPECIAL_STRINGS, "", None, "😀" * 500])
        ],
        *[(2, 0, "user", "again"), (2, 1, "assistant", "twice")] * 2,
        *[
            (2, 1, "assistant", "a tie"),
            (2, None, "user", "last"),
            (2, 5, None, "no role"),
        ],
        *[
            (None, 0, "a: b\\", "odd role"),
            (None, 1, "### </turn>\n", None),
            (3, 0, "system", ""),
        ],
    ]
    turns = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rows).repartition(3)
    )
    windows = chat.format_windows(turns, len, WindowBudget(90, 1, 40, stretch_turns))
    assert collect_digests(windows) == expected_digests(rows)
    assert collect_sorted(
        windows.filter("over_budget"), "conv_id", "n_new", "n_repeated"
    ) == [(1, 1, 0)]


def test_empty_input_yields_no_windows(spark):
    assert (
        collect_digests(chat.format_windows(create_df(spark, TURNS_SCHEMA, []), len))
        == {}
    )


def test_sample_conversations_round_trip(spark, data_dir, database):
    turns = read_table(spark, str(data_dir), "conversations")
    sql_digests = {
        row[0]: row[1:]
        for row in database.sql(queries_sql.CONVERSATION_DIGESTS).fetchall()
    }
    assert (
        collect_digests(queries.chat_windows(turns))
        == expected_digests(turns.collect())
        == sql_digests
    )
