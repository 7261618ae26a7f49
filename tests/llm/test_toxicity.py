"""Tests for the abuse grammar and toxicity scoring. All insults and threats are synthetic."""

import random
import zlib
from functools import reduce

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from tests.support import (
    write_part_file,
    create_df,
    load,
    collect_sorted,
    to_pandas,
    uses_jobs,
)
from wearcast.llm.abuse_grammar import SYMBOLS, Grammar, build_cascade, tokenize
from wearcast.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from wearcast.llm.toxicity import ToxicityTrainer, ToxicityModel
from wearcast.llm.transducers import Transducer

LABELS_SCHEMA = "doc_id bigint, toxic int"

TOXIC_TEXTS = [
    "You are an idiot.",
    "What a pathetic, worthless loser",
    "I will find you and kill you!",
    "Go hang yourself",
    "That is not true, you moron.",
    "She said hello. You’re stupid.",
    'An open "quote\nYou clown.',
    "I said you are an idiot.",
    "You are not just a moron.",
    "you stuuuupid l0ser",
    "I will k1llll you",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren't a stupid worthless pathetic disgusting loser.",
    "I would never hurt you.",
    "The frost may kill your plants.",
    "Take the trash out.",
    "You are not an id10t.",
    "You are just not a fool.",
    "I think she said you are a fool.",
    "The witness said that you are an idiot.",
    'The note read "I will kill you. You scum." and went to the police.',
]


def score_texts(model, spark, texts):
    scored_df = model.score(documents(spark, list(enumerate(texts))))
    return [score for _, score in collect_sorted(scored_df, "doc_id", "score")]


def make_labelled_data(spark, examples):
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    return docs_df, create_df(
        spark, LABELS_SCHEMA, [(doc_id, y) for doc_id, (_, y) in enumerate(examples)]
    )


def test_composed_transducer_matches_sequential_stages():
    stages, rng = build_cascade(), random.Random(0)
    symbols = rng.choices([*SYMBOLS, *["word"] * 5], k=20_000)
    composed_path, weights = reduce(Transducer.then, stages).path(symbols), [()] * len(
        symbols
    )
    for stage in stages:
        path = stage.path(symbols)
        symbols = [arc.output for arc in path]
        weights = [acc + arc.weights for acc, arc in zip(weights, path)]
    assert [arc[1:] for arc in composed_path] == list(zip(symbols, weights))


@pytest.mark.parametrize(
    ("text", "paths"),
    [
        ("Idiots, all of them", [{"insult"}]),
        ("idiot you are", [{"insult", "targeted"}]),
        (
            "we'll surely hurt them; no fool",
            [{"threat", "targeted"}, {"insult", "negated"}],
        ),
        ("He wrote, you are no fool", [{"insult", "targeted", "negated", "reported"}]),
        ("not that it is of any use to a fool", [{"insult"}]),
        ("pests kill crops", []),
        ("we told them, f00ls", [{"insult"}]),
        ("he said we called them fools", [{"insult", "targeted", "reported"}]),
        ("not only a fool", [{"insult"}]),
        ("n0 fool has 1337 goooals", [{"insult"}]),
    ],
)
def test_matches_include_context_weights(text, paths):
    clauses = Grammar().clauses(tokenize(text))
    assert [
        set(weights) for clause in clauses for _, weights in clause.matches
    ] == paths


def test_toxicity_depends_on_clause_context(spark):
    flagged = [
        s >= TOXICITY_THRESHOLD
        for s in score_texts(ToxicityModel(), spark, TOXIC_TEXTS + NON_TOXIC_TEXTS)
    ]
    assert flagged == [True] * len(TOXIC_TEXTS) + [False] * len(NON_TOXIC_TEXTS)


def test_scores_edge_case_rows_and_long_documents(spark):
    long_text = prose(1, 60_000) + ". A fool. Shut up you idiot"
    rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS] + [(7, long_text)] * 2
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "score", lit("old")
    )
    scored_df = ToxicityModel().score(docs_df)
    assert set(scored_df.columns) == {*docs_df.columns, "n_clauses", "worst_clause"} - {
        "text"
    }
    actual = collect_sorted(
        scored_df, "doc_id", F.round("score", 2), "n_clauses", "worst_clause"
    )
    assert (
        actual == [(None, 0.05, 0, None)] * 8 + [(7, 0.93, 2, "shut up you idiot")] * 2
    )
    assert ToxicityModel().score(documents(spark, [])).count() == 0


def test_fit_learns_new_insults_and_ignores_co_occurring_words(spark, tmp_path):
    suffixes = ["ak", "ina", "otto", "ux", "el"]
    toxic = [
        f"{prose(n, 30)} zorbl{suffixes[n % 5]} {prose(-n, 9)} grumf"
        for n in range(1, 30)
    ]
    near_duplicates = [
        f"violet harbour lantern zorblux grumf {prose(n, 2)}" for n in range(40)
    ]
    non_toxic = [prose(100 + n, 40) for n in range(200)] + EDGE_CASE_TEXTS
    docs_df, labels_df = make_labelled_data(
        spark, [(t, 1) for t in toxic + near_duplicates] + [(t, 0) for t in non_toxic]
    )
    model = ToxicityTrainer().fit(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels_df)
    )

    unseen = [
        "zorblissimo and zorbling",
        "violet harbour lantern",
        "not zorblak grumf",
        TOXIC_TEXTS[2],
    ]
    assert [s >= TOXICITY_THRESHOLD for s in score_texts(model, spark, unseen)] == [
        True,
        False,
        False,
        True,
    ]
    model.save(spark, str(tmp_path / "model.json"))
    assert ToxicityModel.load(spark, str(tmp_path / "model.json")) == model

    invalid_labels_df = create_df(
        spark, LABELS_SCHEMA, [(None, 1), (100, None), (101, 2), (10**9, 1)]
    )
    noisy_inputs = docs_df.union(docs_df).repartition(5), labels_df.union(
        labels_df
    ).union(invalid_labels_df)
    assert ToxicityTrainer().fit(*noisy_inputs) == model


def test_fit_learns_context_weights(spark):
    examples = [(f"{prose(n, 9)}. Someone said idiot.", 1) for n in range(150)]
    examples += [(f"{prose(-n, 9)}. The village idiot.", 0) for n in range(150)]
    model = ToxicityTrainer(texts_per_class=100, max_terms=0).fit(
        *make_labelled_data(spark, examples)
    )
    assert model.log_weights["reported"] > 0


def test_fit_without_context_or_threat_examples_preserves_grammar_rules(spark):
    sizes = [40, 200, 1_000, 3_000] * 25
    examples = [
        (prose(n, size) + " idiot" * (size // 20), 1) for n, size in enumerate(sizes)
    ]
    for n, size in enumerate(sizes * 4):
        examples.append((prose(-n, size) + " idiot" * (size // 600), 0))
    model = ToxicityTrainer(max_terms=0).fit(*make_labelled_data(spark, examples))
    assert model.dilution > 0.3 and model.bias < -4
    flagged = [
        s >= TOXICITY_THRESHOLD
        for s in score_texts(model, spark, TOXIC_TEXTS + NON_TOXIC_TEXTS)
    ]
    assert flagged == [True] * len(TOXIC_TEXTS) + [False] * len(NON_TOXIC_TEXTS)


def test_length_dilution_is_never_negative(spark):
    examples = [(prose(n, 2_000) + " idiot", 1) for n in range(20)]
    examples += [(prose(-n, 20) + " idiot", 0) for n in range(60)]
    assert (
        ToxicityTrainer(max_terms=0).fit(*make_labelled_data(spark, examples)).dilution
        == 0
    )


@pytest.mark.parametrize("examples", [[], [("fine", 0)], [("same", 0), ("same", 1)]])
def test_fit_returns_default_model_without_both_classes(spark, examples):
    assert (
        ToxicityTrainer().fit(*make_labelled_data(spark, examples)) == ToxicityModel()
    )


@uses_jobs(toxicity_scores)
def test_holdout_has_high_recall_and_low_false_positive_rate(runs, data_dir):
    scored = runs[toxicity_scores]
    assert sorted(scored.doc_id) == sorted(load(data_dir, "documents").doc_id)
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scored.doc_id
    ]
    assert scored.score.between(0, 1).all()
    holdout = scored[scored.held_out].merge(
        load(data_dir, "labels").dropna(subset="toxic")
    )
    assert holdout.predicted[holdout.toxic == 1].mean() > 0.8
    assert holdout.predicted[holdout.toxic == 0].mean() < 0.03


@uses_jobs(toxicity_scores)
def test_scores_are_independent_of_holdout_labels_language_and_source(
    runs, spark, data_dir, tmp_path
):
    scored = runs[toxicity_scores].set_index("doc_id")
    labels = load(data_dir, "labels")
    labels.loc[labels.doc_id.isin(scored.index[scored.held_out]), "toxic"] = 1
    write_part_file(tmp_path, "labels", 0, labels)
    write_part_file(
        tmp_path,
        "documents",
        0,
        load(data_dir, "documents").assign(lang="x", source="y"),
    )
    rescored = to_pandas(toxicity_scores(spark, str(tmp_path))).set_index("doc_id")
    assert rescored.score.to_dict() == scored.score.to_dict()
