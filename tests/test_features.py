"""Tests for vehicle features, categorical encoding and labels."""

import json

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    assert_same_rows,
    create_df,
    load,
    collect_sorted,
    to_pandas,
    uses_jobs,
)
from wearcast.layout import FLEET_LAYOUT, SPEC_COLUMNS, SensorLayout
from wearcast.operators import encoding, features, profile
from wearcast.operators.labels import balancing_weight, binary_labels
from wearcast.operators.matrix import FeatureRecipe
from wearcast.plans import features as jobs
from wearcast.plans import inputs_sql, profiling
from wearcast.validation import InputError

NAN, INF = float("nan"), float("inf")
LAYOUT = SensorLayout(("c",), {"h": ("h_0", "h_1", "h_2")})
READOUTS = [
    (1, 5, 80, 2, 2, 0),
    (1, 1, 10, 1, 1, 2),
    (1, 2, NAN, None, INF, None),
    (1, 3, 30, 0, None, 4),
    (2, 1, 5, 0, 0, 0),
    (2, 2, 5, 1, 0, 1),
    (3, 4, 7, 0, 3, 0),
    (4, 1, -INF, 1, 0, 0),
    (5, 2, 9, 1, 1, 1),
    (5, 2, 3, 1, 1, 1),
    (5, None, 6, 1, 1, 1),
    (None, 1, 1, 1, 1, 1),
]


@pytest.fixture(scope="module")
def readouts(spark):
    schema = "vehicle_id long, time_step double, c double, h_0 double, h_1 double, h_2 double"
    return create_df(spark, schema, READOUTS).repartition(3)


@pytest.fixture(scope="module")
def built(readouts):
    return (
        features.vehicle_features(readouts, layout=LAYOUT)
        .orderBy("vehicle_id")
        .toArrow()
    )


@pytest.mark.parametrize(
    ("feature", "expected"),
    {
        "n_readouts": [4, 2, 1, 1, 3],
        "c_first": [10, 5, 7, None, 3],
        "c_last": [80, 5, 7, None, 9],
        "c_delta": [70, 0, 0, None, 6],
        "c_mean": [40, 5, 7, None, 6],
        "c_std": [29.439203, 0, 0, None, 2.449490],
        "c_slope": [17.5, 0, None, None, None],
        "c_r2": [0.942308, None, None, None, None],
        "h_1_max": [2, 0, 3, 0, 1],
        "h_total_mean": [3, 1, 3, 1, 3],
        "h_total_std": [2, 1.414214, None, None, 0],
        "h_total_min": [0, 0, 3, 1, 3],
        "h_centroid_mean": [1.25, 1, 1, 0, 1],
        "h_centroid_std": [0.75, None, None, None, 0],
        "study_length_time_step": [5, 2, 4, 1, 2],
    }.items(),
)
def test_features_match_hand_computed_values(built, feature, expected):
    assert built[feature].to_pylist() == pytest.approx(expected, abs=1e-6)


def test_wide_and_narrow_layouts_produce_same_features(readouts, built):
    extra_bins = tuple(f"g_{i}" for i in range(features.MAX_WIDE_COLUMNS // 4))
    wide_layout = SensorLayout(LAYOUT.counters, {"g": extra_bins, **LAYOUT.families})
    padded_df = readouts.withColumns(dict.fromkeys(extra_bins, col("h_1")))
    pivoted_df = features.vehicle_features(padded_df, layout=wide_layout).select(
        built.column_names
    )
    assert_same_rows(to_pandas(pivoted_df), built.to_pandas())


@pytest.mark.parametrize("order", [[0, 2, 10], [10, 0, 2], [2, 10]])
def test_centroid_uses_bin_numbers_not_column_positions(spark, order):
    bin_counts = {0: 0.0, 2: 3.0, 10: 1.0}
    histogram_df = spark.range(1).select(
        *(lit(bin_counts[n]).alias(f"s291_{n}") for n in order)
    )
    shapes_df = histogram_df.selectExpr(
        *features.histogram_shapes(SensorLayout.infer(histogram_df.columns))
    )
    assert collect_sorted(shapes_df) == [(4.0, 4.0)]


def test_layout_orders_bins_by_number_and_omits_missing_sensors():
    layout = SensorLayout.infer(["s291_10", "s291_2", "s666_0", "s2910_1", "other"])
    assert layout == SensorLayout(("s666_0",), {"s291": ("s291_2", "s291_10")})
    assert (len(FLEET_LAYOUT.sensors), len(FLEET_LAYOUT.features)) == (105, 493)


def test_merged_bin_statistics_match_full_recompute(readouts):
    def compute_partial_stats(condition, load_no):
        batch_df = readouts.where(condition)
        return features.bin_statistics(batch_df, LAYOUT.bins).withColumn(
            "last_load", lit(load_no)
        )

    in_second_load = col("time_step").isin(2).eqNullSafe(True)
    merged_df = features.pool_bin_statistics(
        compute_partial_stats(~in_second_load, 1).union(
            compute_partial_stats(in_second_load, 2)
        )
    ).drop("last_load")
    assert_same_rows(
        to_pandas(merged_df), to_pandas(features.bin_statistics(readouts, LAYOUT.bins))
    )


def test_one_hot_flags_are_fit_on_train_in_code_point_order(spark):
    def create_specs_df(*values):
        return create_df(spark, "vehicle_id int, spec_0 string", enumerate(values))

    flags = encoding.fit_flags(
        create_specs_df("Cat2", "Cat10", None, "Cat1"), ["spec_0"]
    )
    encoded_df = encoding.encode(
        create_specs_df("Cat10", "Cat99", None, "cat2"), flags, ["vehicle_id"]
    )
    assert encoded_df.columns == ["vehicle_id", "spec_0_cat10", "spec_0_cat2"]
    assert collect_sorted(encoded_df) == [(0, 1, 0), (1, 0, 0), (2, 0, 0), (3, 0, 0)]
    assert encoding.flags_from_names(["s171_0_mean", *encoded_df.columns]) == flags


def test_special_characters_and_case_variants_get_distinct_flags(spark):
    values = ["", "${x}", "Cat1", "Cat1 ", "Cät1", "a'b\\", "cat1"]
    specs_df = create_df(spark, "vehicle_id int, spec_0 string", enumerate(values))
    encoded_df = encoding.encode(
        specs_df, encoding.fit_flags(specs_df, ["spec_0"]), ["vehicle_id"]
    )
    assert len({column.lower() for column in encoded_df.columns}) == len(values)
    assert collect_sorted(encoded_df) == [
        (n, *(int(n == idx) for idx in range(1, 7))) for n in range(7)
    ]


def test_labels_use_preferred_column(spark):
    outcomes_df = create_df(
        spark, "vehicle_id int, label int, class_label int", [(1, 0, 4), (2, 1, None)]
    )
    assert collect_sorted(binary_labels(outcomes_df)) == [(1, 1), (2, 0)]
    assert collect_sorted(binary_labels(outcomes_df.drop("class_label"))) == [
        (1, 0),
        (2, 1),
    ]
    with pytest.raises(InputError, match="No label column"):
        binary_labels(outcomes_df.select("vehicle_id"))
    with pytest.raises(InputError, match="both classes"):
        balancing_weight(outcomes_df.where("label = 0"), "label")


def test_recipe_fills_missing_sensors_and_rejects_duplicate_label_keys(spark):
    train_df = create_df(
        spark, "vehicle_id int, time_step double, s171_0 double, s666_0 double", []
    )
    specs_df = create_df(
        spark, "vehicle_id int, spec_0 string", [(1, "Cat1"), (7, "Cat0")]
    )
    labels_df = create_df(spark, "vehicle_id int, class_label int", [(2, 4), (8, 4)])
    test_df = create_df(
        spark, "vehicle_id int, time_step double, s666_0 double", [(1, 1, 5), (2, 1, 6)]
    )
    recipe = FeatureRecipe.fit(train_df, specs_df)

    matrix_df = recipe.matrix(test_df, labels_df, specs_df, ["vehicle_id"])
    assert matrix_df.columns == ["vehicle_id", *recipe.features, "in_study_repair"]
    assert collect_sorted(
        matrix_df, "s666_0_last", "s171_0_last", "spec_0_cat1", "in_study_repair"
    ) == [
        (5, 0, 1, None),
        (6, 0, None, 1),
    ]
    with pytest.raises(InputError, match="Repeated keys in the labels"):
        recipe.matrix(test_df, labels_df.union(labels_df), specs_df, ["vehicle_id"])


def test_key_violations_count_duplicate_ids_and_include_empty_splits(spark, readouts):
    keys_df = create_df(
        spark, "split string, vehicle_id long", [("test", 1), ("test", 1), ("test", 9)]
    )
    violations_df = profile.count_key_violations(
        readouts.withColumn("split", lit("test")), keys_df, keys_df.distinct()
    )
    counts = {(split, check): count for split, check, count in violations_df.collect()}
    assert len(counts) == 27
    assert {check: count for (_, check), count in counts.items() if count} == {
        "null_vehicle_id": 1,
        "missing_time_step": 1,
        "repeated_time_step": 1,
        "no_label": 4,
        "no_spec": 4,
        "label_without_readouts": 1,
        "spec_without_readouts": 1,
        "repeated_label_id": 1,
    }
    with pytest.raises(InputError, match="split"):
        profile.count_key_violations(readouts, keys_df, keys_df)


@uses_jobs(jobs.build_split_features, jobs.encode_specs)
def test_full_matrix_matches_sql_and_pandas(runs, database, data_dir):
    matrix = runs[jobs.build_split_features]
    keys = ["split", "vehicle_id"]
    unpivoted = matrix.melt(keys, list(FLEET_LAYOUT.features), "feature")
    assert_same_rows(unpivoted, database.sql(inputs_sql.NUMERIC_FEATURES).df())

    specs = load(data_dir, "vehicle_specs")
    flags = {
        f"{column}_{level.lower()}": (specs[column] == level).astype(int)
        for column in SPEC_COLUMNS
        for level in sorted(specs[column][specs.split == "train"].dropna().unique())[1:]
    }
    encoded = pd.concat([specs[keys], pd.DataFrame(flags)], axis=1)
    assert_same_rows(runs[jobs.encode_specs], encoded)
    expected = (
        matrix[keys]
        .merge(encoded, "left")
        .merge(database.sql(inputs_sql.LABELS).df(), "left")
    )
    assert_same_rows(matrix.drop(columns=list(FLEET_LAYOUT.features)), expected)

    recipe = json.loads(
        (runs.folder(jobs.build_split_features) / "recipe.json").read_text()
    )
    assert recipe["features"] == list(matrix.columns[2:-1])


@uses_jobs(jobs.build_train_features_declared)
def test_declared_matrix_is_written_as_csv_with_quality_reports(runs):
    job = jobs.build_train_features_declared
    quality = runs[job].set_index("vehicle_id").sort_index()
    part_files = (runs.folder(job) / "matrix").glob("*.csv")
    matrix = pd.concat(
        pd.read_csv(path, index_col="vehicle_id") for path in part_files
    ).sort_index()
    assert list(matrix.iloc[:, :-1].isna().sum(axis=1)) == list(quality.n_missing)
    assert runs.written(job, "label_counts").n_vehicles.sum() == len(quality)
    assert list(runs.written(job, "most_missing").n_missing) == list(
        matrix.iloc[:, :-1].isna().sum().nlargest(20)
    )


@uses_jobs(jobs.spec_vocabulary)
def test_saved_vocabulary_reproduces_train_encoding(runs, spark, data_dir):
    vocabulary_df = spark.read.parquet(
        str(runs.folder(jobs.spec_vocabulary) / "vocabulary")
    )
    train_df = spark.read.parquet(str(data_dir / "vehicle_specs.parquet")).where(
        "split = 'train'"
    )
    assert encoding.flags_from_usage(vocabulary_df) == encoding.fit_flags(train_df)


@uses_jobs(profiling.explore_training_data, profiling.sequence_length_summary)
def test_profiles_are_written(runs):
    job = profiling.explore_training_data
    for table, columns in runs[job].groupby("table_name").column_name:
        part_files = (runs.folder(job) / f"{table}_summary").glob("*.csv")
        assert set(pd.concat(map(pd.read_csv, part_files)).column_name) == set(columns)
    assert set(runs.written(job, "column_types").column_type) == {
        "bigint",
        "int",
        "double",
        "string",
    }
    assert len(runs.written(job, "most_missing")) == 20

    histogram = runs.written(profiling.sequence_length_summary, "length_histogram")
    lengths = runs[profiling.sequence_length_summary].query("measure == 'length'")
    assert dict(histogram.groupby("split").n_values.sum()) == dict(
        lengths.set_index("split").n_vehicles
    )
