"""Tests for source mixing, checked against iterative budget allocation and sampling order."""

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    nulls_last,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted, uses_jobs
from wearcast.llm import queries
from wearcast.llm.mixing import Mixture

MIXTURE = Mixture((5, 2, 1))


def corpus():
    sources = ["web"] * 5 + ["Books", "code", "é", None, "web"]
    rows = [(n, prose(n, 5 + n % 40), "en", sources[n % 10]) for n in range(300)]
    rows += [(300 + n, text, "en", "web") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(400, "a tiny source", "en", "A"), (401, None, "en", "blank")]
    return rows + [(None, prose(0, 101), "en", "copies")] * 37


def reference_budgets(sizes):
    weights = {
        name: (5, 2, 1)[n % 3] for n, name in enumerate(sorted(sizes, key=nulls_last))
    }
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weight for name, weight in uncapped.items()}
        capped |= newly_capped


def assert_plan_matches_budgets(plan):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {name: sum(row.size for row in rows) for name, rows in by_source.items()}
    for name, target in reference_budgets(sizes).items():
        rows = by_source[name]
        assert {row.source_size for row in rows} == {sizes[name]}
        assert [row.target for row in rows] == pytest.approx([target] * len(rows))
        assert abs(sum(row.taken for row in rows) - target) <= 0.5 + 1e-6
        assert all(0 <= row.taken <= 3 * row.size for row in rows)
        assert sum(row.taken % row.size > 0 for row in rows if row.size) <= 1
    return by_source


def test_each_source_is_sampled_to_budget_in_deterministic_random_order(scattered):
    rows = corpus()
    plan = MIXTURE.plan(with_conflicting_columns(documents(scattered, rows))).collect()
    assert Counter(row[:2] for row in plan) == Counter(
        (r[0], len(words_of(r[1]))) for r in rows
    )
    for source_rows in assert_plan_matches_budgets(plan).values():
        ordered = sorted(
            (row.ticket, -row.extra / row.size) for row in source_rows if row.size
        )
        fractions = [fraction for _, fraction in ordered]
        assert fractions == sorted(fractions)
    assert Counter(MIXTURE.plan(documents(scattered, rows[::-1])).collect()) == Counter(
        plan
    )


def test_mix_matches_planned_word_counts_without_python_udfs(spark, capsys):
    rows = corpus()
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = MIXTURE.apply(docs)
    originals = {row[0]: row[1] for row in rows}
    actual_counts = Counter()
    planned_counts = Counter()
    for row in mixed_df.collect():
        assert originals[row.doc_id].startswith(row.text) and row["size"] == "extra"
        actual_counts[row.doc_id] += len(words_of(row.text))
    for row in MIXTURE.plan(docs).collect():
        planned_counts[row.doc_id] += row.taken
    assert actual_counts == +planned_counts and mixed_df.columns == docs.columns
    mixed_df.explain()
    query_plan = capsys.readouterr().out
    assert not any(
        node in query_plan for node in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_named_weights_produce_expected_epochs(spark):
    rows = [
        (1, " a  b\nc d", "en", "x"),
        (2, "e f", "en", None),
        (3, "g h i j", "en", "other"),
    ]
    mixed_df = Mixture({"x": 1, None: 9}, share=1.3).apply(
        documents(spark, rows), "epoch"
    )
    assert collect_sorted(mixed_df, "doc_id", "epoch", "text") == [
        (1, 0, " a  b\nc d"),
        (1, 1, " a  b\nc"),
        *[(2, epoch, "e f") for epoch in range(3)],
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    assert MIXTURE.apply(documents(spark, rows)).count() == 0


@uses_jobs(queries.source_mix)
def test_sample_document_mix_matches_budgets(runs):
    assert_plan_matches_budgets(runs[queries.source_mix].itertuples())
