"""Tests for running totals, quantiles, joins and sampling over groups that span partitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lag, lead

from tests.support import (
    assert_same_rows,
    create_df,
    load,
    collect_sorted,
    to_pandas,
    uses_jobs,
)
from wearcast.operators import joins, quantiles, sampling
from wearcast.operators.components import connected_components
from wearcast.operators.ordering import with_bounded_windows, running_totals
from wearcast.operators.traces import histogram_traces
from wearcast.plans import profiling
from wearcast.plans import sampling as jobs
from wearcast.validation import InputError

NAN, INF = float("nan"), float("inf")


def test_running_totals_span_partitions_for_skewed_and_null_keys(scattered):
    groups = ["hot"] * 300 + [None] * 90 + ["a", "b", "b"]
    rows = [(group, i, i % 7) for i, group in enumerate(groups)]
    df = create_df(scattered, "g string, t int, x int", rows)
    actual = to_pandas(running_totals(df, ["g"], [desc("t")], {"x": col("x")}))

    expected = pd.DataFrame(rows[::-1], columns=["g", "t", "x"])
    grouped = expected.groupby("g", dropna=False).x
    assert_same_rows(
        actual,
        expected.assign(x_so_far=grouped.cumsum(), x_total=grouped.transform("sum")),
    )


def test_bounded_windows_span_block_boundaries(spark):
    def build_lag_lead(window):
        return {
            "before": lag("id", 2).over(window),
            "after": lead("id", 2).over(window),
        }

    result_df = with_bounded_windows(
        spark.range(1, 21), [], "id", 2, build_lag_lead, block_rows=3
    )
    expected = [
        (n, n - 2 if n > 2 else None, n + 2 if n < 19 else None) for n in range(1, 21)
    ]
    assert collect_sorted(result_df) == expected


def test_describe_handles_ties_single_values_and_empty_groups(scattered):
    groups = {
        "many": [1.0] * 40 + list(range(30)),
        "one": [5],
        "same": [0.1] * 3,
        "none": [None],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    actual = to_pandas(
        quantiles.describe(create_df(scattered, "g string, value double", rows), ["g"])
    )

    grouped = pd.DataFrame(rows, columns=["g", "value"]).groupby("g").value
    expected = pd.concat([grouped.size(), grouped.describe()], axis=1).reset_index()
    assert_same_rows(actual, expected.set_axis(actual.columns, axis=1))
    assert actual.set_index("g")["std"]["same"] == 0


@pytest.mark.parametrize(("q", "sortable"), [(0.5, 0), (0.5, 20_000), (0.98, 0)])
def test_column_quantiles_are_exact_with_sketch_pruning(scattered, q, sortable):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "smooth": rng.lognormal(0, 3, 40_000),
            "tied": rng.choice([0.0, 1.0, NAN, INF], 40_000),
            "gap": np.repeat([-1e9, 1e9], 20_000) + rng.random(40_000),
            "empty": NAN,
        }
    )
    actual = quantiles.column_quantiles(
        scattered.createDataFrame(pdf), list(pdf), q, sortable
    )
    expected = pdf.replace(INF, NAN).quantile(q).dropna().to_dict()
    assert actual == pytest.approx(expected, rel=1e-12, abs=1e-6)


def test_keyed_quantiles_match_for_in_memory_and_distributed_groups(scattered):
    rng = np.random.default_rng(0)
    keys = [1] * 200 + [2] * 9 + [3, None]
    rows = [(key, float(rng.integers(50)), None if key == 1 else 2.0) for key in keys]
    df = create_df(scattered, "k int, a double, b double", rows)
    hybrid, in_memory = (
        to_pandas(quantiles.keyed_quantiles(df, "k", ["a", "b"], {"q10": 0.1}, limit))
        for limit in (10, 1000)
    )
    assert_same_rows(hybrid, in_memory)
    hot_key_stats = hybrid.set_index(["k", "column_no"]).loc[1]
    assert hot_key_stats.q10[0] == pytest.approx(
        np.quantile([row[1] for row in rows[:200]], 0.1)
    )
    assert (len(hybrid), hot_key_stats.n_known[1]) == (6, 0)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_dimension_lookup_matches_plain_join(spark, how):
    facts_df = create_df(
        spark,
        "k int, n int",
        [(k, n) for n, k in enumerate([1] * 50 + [2, 9, 9, None])],
    )
    dimension = joins.Dimension(
        create_df(spark, "k int, v string", [(1, "a"), (2, "b")]), ["k"], max_bytes=50
    )
    assert not dimension.is_small
    assert collect_sorted(dimension.attach(facts_df, how)) == collect_sorted(
        facts_df.join(dimension.rows, "k", how)
    )


def test_enrich_renames_conflicting_columns_and_rejects_duplicate_keys(spark):
    facts_df = create_df(spark, "k int, note string", [(1, "x"), (2, "y")])
    dim_df = create_df(spark, "k int, note string", [(1, "z")])
    joined_df = joins.enrich(facts_df, dim_df, ["k"], "spec")
    assert collect_sorted(joined_df, "k", "note", "note_spec") == [
        (1, "x", "z"),
        (2, "y", None),
    ]
    with pytest.raises(InputError, match="Repeated keys in spec"):
        joins.enrich(facts_df, dim_df.union(dim_df), ["k"], "spec")
    unvalidated_df = joins.enrich(
        facts_df, dim_df.union(dim_df), ["k"], "spec", validate=False
    )
    assert collect_sorted(unvalidated_df, "k") == [(1,), (1,), (2,)]


def test_long_trace_dense_ranks_time_steps_and_keeps_duplicates(scattered):
    rows = [(1, n // 3, n) for n in range(120)] + [(1, NAN, 0), (2, 5, None), (3, 1, 1)]
    readouts_df = create_df(
        scattered, "vehicle_id int, time_step double, h_0 double", rows
    )
    selected_df = create_df(scattered, "vehicle_id int", [(1,), (2,)])
    traces_df = histogram_traces(
        readouts_df, selected_df, ["vehicle_id"], {"h": ["h_0"]}
    )
    assert collect_sorted(traces_df) == [
        (1, n // 3 + 1, n // 3, n) for n in range(120)
    ] + [(2, 1, 5, 0)]


def test_connected_components_of_shuffled_chain_pair_and_singleton(spark):
    chain = np.random.default_rng(0).permutation(24).tolist()
    edges_df = create_df(
        spark, "a long, b long", [*zip(chain, chain[1:]), (24, 25), (25, 24), (26, 26)]
    )
    actual = to_pandas(connected_components(spark.range(27), edges_df, "id"))
    components = sorted(sorted(ids) for _, ids in actual.groupby("component").id)
    assert components == [list(range(24)), [24, 25], [26]]


def test_remainder_rows_and_small_classes_are_assigned_to_lowest_folds(scattered):
    rows = [(n, 0) for n in range(8)] + [(20, 1), (10, 1)]
    folds_df = sampling.with_folds(
        create_df(scattered, "vehicle_id long, y int", rows), "y"
    )
    assert [fold for _, fold in collect_sorted(folds_df, "vehicle_id", "fold")] == [
        0,
        0,
        0,
        1,
        1,
        1,
        2,
        2,
        0,
        1,
    ]


def test_sample_is_independent_of_row_order_and_id_order(spark):
    vehicles_df = spark.range(20_000).withColumnRenamed("id", "vehicle_id")
    sampled = collect_sorted(sampling.sample(vehicles_df, 400))
    assert sampled == collect_sorted(sampling.sample(vehicles_df.repartition(5), 400))
    ids, draw_numbers, _ = np.array(sampled).T
    assert sorted(draw_numbers) == list(range(1, 401))
    assert (
        abs(ids.mean() - 10_000) < 1_000
        and abs(np.corrcoef(ids, draw_numbers)[0, 1]) < 0.2
    )


@uses_jobs(jobs.stratified_holdout)
def test_holdout_contains_30_percent_of_each_class(runs, data_dir):
    assignments = runs[jobs.stratified_holdout]
    assert sorted(assignments.vehicle_id) == sorted(
        load(data_dir, "review_cases").vehicle_id
    )
    for _, group in assignments.groupby("y_true"):
        assert set(group.class_size) == {len(group)}
        assert (
            set(group.class_holdout)
            == {(3 * len(group) + 5) // 10}
            == {sum(group.side == "holdout")}
        )


@uses_jobs(jobs.background_sample)
def test_background_is_sampled_from_test_split_and_written(runs, data_dir):
    test_pdf = load(data_dir, "fleet_features").query("split == 'test'")
    sampled = runs[jobs.background_sample]
    assert sorted(sampled.draw_no) == list(range(1, min(500, len(test_pdf)) + 1))
    assert set(sampled.population) == {len(test_pdf)} and sampled.vehicle_id.is_unique
    written = runs.written(jobs.background_sample, "background")
    assert_same_rows(
        written[test_pdf.columns],
        test_pdf[test_pdf.vehicle_id.isin(sampled.vehicle_id)],
    )


@uses_jobs(jobs.error_samples)
def test_error_samples_come_from_their_cohort(runs, data_dir):
    cases = load(data_dir, "review_cases")
    for error_type, sampled in runs[jobs.error_samples].groupby("error_type"):
        is_false_negative = error_type == "FN"
        cohort = cases[
            (cases.y_true == is_false_negative)
            & ((cases.y_proba < 0.51) == is_false_negative)
        ]
        assert len(sampled.merge(cohort, on=["vehicle_id", "y_proba"])) == min(
            5, len(cohort)
        )
        assert set(sampled.cohort_size) == {len(cohort)}
        assert set(sampled.representative_id) == {cohort.vehicle_id.min()}


@uses_jobs(profiling.approx_sensor_quartiles)
def test_approx_quartiles_are_within_rank_error_bound(runs, data_dir):
    splits = dict(list(load(data_dir, "readouts").groupby("split")))
    estimates = runs[profiling.approx_sensor_quartiles]
    assert len(estimates) == 105 * len(splits)
    for row in estimates.itertuples():
        values = splits[row.split][row.sensor].to_numpy()
        values = values[np.isfinite(values)]
        assert (row.n_known, row.min_value, row.max_value) == (
            len(values),
            min(values),
            max(values),
        )
        for q, estimate in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            assert (values < estimate).sum() <= (q + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (q - 0.001) * len(values) - 1


@uses_jobs(profiling.approx_vehicle_counts)
def test_approx_vehicle_counts_are_within_tolerance(runs, data_dir):
    readouts = load(data_dir, "readouts")
    for row in runs[profiling.approx_vehicle_counts].itertuples():
        cumulative = readouts[
            (readouts.split == row.split) & (readouts.load_no <= row.load_no)
        ]
        batch = cumulative[cumulative.load_no == row.load_no]
        assert row.n_rows == len(batch)
        assert row.vehicles == pytest.approx(
            batch.vehicle_id.nunique(), rel=0.05, abs=2
        )
        assert row.vehicles_so_far == pytest.approx(
            cumulative.vehicle_id.nunique(), rel=0.05, abs=2
        )
