"""Tests for quality rules, checked against reference counts, a sort-based MCD fit and labels."""

import math
import random
import string
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    base_counts,
    documents,
    prose,
    count_text_shuffles,
    with_conflicting_columns,
)
from tests.support import create_df, load, uses_jobs
from wearcast.llm import mcd, queries
from wearcast.llm.quality import BASE_COUNTS, QualityRules
from wearcast.operators.joins import BROADCAST_SETTING
from wearcast.session import materialize


def reference_c_steps(points, floors, support_fraction):
    """Run MCD concentration steps locally, selecting each subset by sorting on distance."""
    n_features = points.shape[1]
    cutoff = mcd.chi_square_quantile(support_fraction, n_features)
    consistency_factor = support_fraction / mcd.chi_square_cdf(cutoff, n_features + 2)
    centre = np.median(points, axis=0)
    scatter = np.diag(floors**2)
    log_det = math.inf
    while True:
        offsets = points - centre
        distances = (offsets @ np.linalg.inv(scatter) * offsets).sum(axis=1)
        subset = points[
            np.argsort(distances)[: math.ceil(support_fraction * len(points))]
        ]
        centre = subset.mean(axis=0)
        eigvals, eigvecs = np.linalg.eigh(
            consistency_factor * np.cov((subset / floors).T, bias=True)
        )
        scatter = np.outer(floors, floors) * (
            eigvecs @ np.diag(np.maximum(eigvals, 1)) @ eigvecs.T
        )
        if log_det - (log_det := np.linalg.slogdet(scatter)[1]) < mcd.MIN_GAIN:
            return centre, scatter


def test_chi_square_quantiles_match_known_values():
    assert mcd.chi_square_quantile(0.95, 1) == pytest.approx(3.8415, abs=1e-4)
    assert mcd.chi_square_quantile(0.999, 6) == pytest.approx(22.4577, abs=1e-4)


def test_mcd_is_robust_to_one_third_outliers_and_matches_reference(spark):
    rng = np.random.default_rng(0)
    floors = np.array([0.01, 0.01])
    inliers = rng.multivariate_normal([1, -2], [[1, 0.8], [0.8, 1]], 2_000)
    points = (
        np.rint(np.vstack([inliers, rng.normal([6, -9], 0.5, (1_000, 2))]) * 1024)
        / 1024
    )
    rows = (
        [(1, point) for point in points.tolist()]
        + [(2, [3.0, 4.0])] * 60
        + [(3, [0.0, 0.0])]
    )
    vectors = create_df(spark, "scope bigint, vector array<double>", rows)
    models_df = mcd.fit(
        vectors.selectExpr("*", "array(0.01D, 0.01D) AS noise"), 2, 0.6, 50
    )
    models = {row.scope: row for row in models_df.collect()}

    centre, scatter = reference_c_steps(points, floors, 0.6)
    whitener = np.reshape(models[1].whitener, (2, 2))
    assert models[1].centre == pytest.approx(centre, abs=0.01)
    assert models[1].centre == pytest.approx([1, -2], abs=0.1)
    assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(scatter, rel=0.02)
    assert models[2].centre == [3, 4] and models[2].whitener == pytest.approx(
        [100, 0, 0, 100]
    )
    assert 3 not in models


def test_outliers_are_detected_per_group(spark):
    # Synthetic low-quality documents: all-caps text and pipe-delimited words.
    texts = [prose(n, 80 + 7 * n) for n in range(130)]
    rows = [(n, texts[n], "en", "news") for n in range(70)]
    rows += [(n, texts[n].upper(), "en", None) for n in range(70, 125)]
    rows += [(200, texts[125].upper(), "en", "news"), (201, texts[126], "en", None)]
    rows += [(202, texts[127].replace(" ", " | "), "en", "news")]
    rows += [
        (203, texts[128].replace(" ", " | "), None, "tiny"),
        (125, texts[129], None, "tiny"),
    ]
    rows += [(126, prose(5, 50_000), "en", "news")]
    verdicts = QualityRules().judge(documents(spark, rows)).collect()
    assert not any(row.base_failed for row in verdicts)
    assert sorted(row.doc_id for row in verdicts if not row.kept) == [
        200,
        201,
        202,
        203,
    ]
    assert Counter(row.judged_among for row in verdicts) == {"source": 129, "corpus": 2}


def test_rejects_outlier_detectable_only_by_covariance(spark):
    def make_text(seed, n_uppercase, n_numeric):
        # Generate five-letter words, uppercasing some and replacing others with numbers.
        rng = random.Random(seed)
        words = [
            "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(1_000)
        ]
        words[:n_uppercase] = map(str.upper, words[:n_uppercase])
        words[-n_numeric:] = (
            str(rng.randrange(10_000, 99_999)) for _ in range(n_numeric)
        )
        return " ".join(words)

    counts = range(50, 350, 3)
    rows = [(n, make_text(n, n, n), "en", "together") for n in counts]
    rows += [(-n, make_text(-n, n, 50 + 37 * n % 300), "en", "apart") for n in counts]
    imbalanced_text = make_text(0, 280, 120)
    rows += [
        (1_000, imbalanced_text, "en", "together"),
        (1_001, imbalanced_text, "en", "apart"),
    ]
    verdicts = QualityRules().judge(documents(spark, rows)).collect()
    assert [row.doc_id for row in verdicts if not row.kept] == [1_000]


def test_base_counts_and_filter_handle_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \na\na \n#|<é>\n\n",
        "a b c d a b c",
        prose(1, 49),
        prose(1, 50),
    ]
    rows = [
        *enumerate(texts),
        *[(None, prose(2, 70))] * 2,
        (None, "short"),
        (0, prose(3, 70)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = [tuple(row)[:6] for row in QualityRules().judge(docs).collect()]
    assert Counter(actual) == Counter(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )
    filtered_df = QualityRules().keep(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(
        [*rows[11:14], rows[15]]
    )


def test_filter_does_not_shuffle_text_when_many_rows_are_rejected(spark, capsys):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "4000")
    # Synthetic low-quality documents: one all-caps text and many single-word texts.
    rows = [(n, prose(n, 200)) for n in range(60)] + [(60, prose(60, 200).upper())]
    rows += [(n, "stub") for n in range(100, 1_100)]
    filtered_df = QualityRules().keep(materialize(documents(session, rows)))
    assert count_text_shuffles(filtered_df, capsys) == 0
    filtered_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(60))


def test_empty_input_produces_empty_output(spark):
    assert QualityRules().keep(documents(spark, [])).count() == 0


@uses_jobs(queries.quality_verdicts)
def test_verdicts_agree_with_held_out_labels(runs, data_dir):
    verdicts = runs[queries.quality_verdicts].merge(
        load(data_dir, "documents"), on="doc_id"
    )
    assert [*map(base_counts, verdicts.text)] == [
        *map(tuple, verdicts[[*BASE_COUNTS]].values)
    ]
    failed = (verdicts.n_words < 50) | (
        100 * verdicts.n_repeat_words > 50 * verdicts.n_words
    )
    assert (verdicts.base_failed == failed).all() and not verdicts.kept[failed].any()
    passed_by_label = (
        verdicts[~failed]
        .merge(load(data_dir, "labels"), on="doc_id")
        .groupby("quality")
        .kept
    )
    assert passed_by_label.mean()[1] > 0.97 and passed_by_label.mean()[0] < 0.1
