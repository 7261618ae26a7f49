"""Tests for the query plan and storage properties that let jobs scale to a large cluster."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, repeat, spark_partition_id

from wearcast import session
from wearcast.operators import features, joins, sampling
from wearcast.operators.components import connected_components
from wearcast.operators.ordering import with_row_number
from wearcast.plans import evaluation, inputs
from wearcast.validation import InputError, collect_bounded


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def parse_plan_operators(plan_text):
    """Return the operator names in a formatted plan, from the root down to the scans."""
    return re.findall(r"(\w+)[\w ]* \(\d+\)", plan_text.split("\n\n")[0])


def test_vehicle_features_shuffles_only_aggregates(spark, data_dir, plan):
    ops = parse_plan_operators(
        plan(features.vehicle_features(inputs.readouts(spark, str(data_dir))))
    )
    shuffle_inputs = [child for op, child in zip(ops, ops[1:]) if op == "Exchange"]
    assert shuffle_inputs and all(op.endswith("Aggregate") for op in shuffle_inputs)
    assert not any("Python" in op or "Join" in op for op in ops)


@pytest.mark.parametrize(
    "build", [features.vehicle_features, features.counter_summaries]
)
def test_feature_plans_do_not_sort_exploded_readouts(spark, data_dir, plan, build):
    ops = parse_plan_operators(plan(build(inputs.readouts(spark, str(data_dir)))))
    scans = re.findall(
        r"\w+Aggregate(?: (?:Sort|Project|Filter|Generate))* Scan", " ".join(ops)
    )
    assert len(scans) == ops.count("Scan") and any("Generate" in scan for scan in scans)
    assert not any("Sort" in scan and "Generate" in scan for scan in scans)


def test_feature_subset_prunes_columns_and_shuffles_once(spark, data_dir, plan):
    readouts = inputs.readouts(spark, str(data_dir))
    plan_text = plan(
        features.vehicle_features(readouts, only=["s666_0_slope", "s397_3_max"])
    )
    assert (
        "struct<vehicle_id:bigint,time_step:double,s666_0:double,s397_3:double>"
        in plan_text
    )
    assert parse_plan_operators(plan_text).count("Exchange") == 1


def test_cost_sweep_scans_once_with_predicate_pushdown(spark, data_dir, plan):
    plan_text = plan(evaluation.cost_sweep(spark, str(data_dir)))
    assert (
        parse_plan_operators(plan_text).count("Scan") == 1 and "Join" not in plan_text
    )
    assert re.search(r"PushedFilters: .*In\(y_true", plan_text)


def test_sampling_applies_group_limit_before_shuffle(spark, data_dir, plan):
    cases, _ = inputs.cases(spark, str(data_dir))
    ops = parse_plan_operators(
        plan(sampling.sample_per_group(cases, ["error_type"], 5))
    )
    assert ops[ops.index("Exchange") + 1] == "WindowGroupLimit"


def test_ranking_distributes_single_group_across_partitions(scattered):
    ranked = with_row_number(
        scattered.range(8_000).withColumn("g", lit("hot")), ["g"], ["id"]
    )
    sizes = [
        row["count"] for row in ranked.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(sizes) >= 4 and max(sizes) < 4_000


def test_dimension_size_is_measured_in_bytes(spark):
    df = spark.range(3).withColumn("words", array(repeat(lit("x"), 1_000)))
    assert joins.Dimension(df, ["id"], max_bytes=4_000).is_small
    assert not joins.Dimension(df, ["id"], max_bytes=3_000).is_small


@pytest.mark.parametrize("hot_key", ["NULL", "7"])
@pytest.mark.parametrize("max_bytes", [0, 1_000])
def test_join_on_skewed_key_keeps_partitions_balanced(
    scattered, plan, hot_key, max_bytes
):
    fact_df = scattered.range(90_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k"
    )
    dimension_df = scattered.range(90_000).selectExpr("id AS k", "-id AS v")
    joined = joins.Dimension(dimension_df, ["k"], max_bytes).attach(fact_df, "left")
    sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 90_000 and max(sizes) < 20_000
    assert joined.filter("NOT v <=> -k").isEmpty()
    assert ("BroadcastExchange" in plan(joined)) == (max_bytes > 0 or hot_key == "NULL")


def test_connected_components_handles_long_chain_without_planning_slowdown(spark):
    nodes = spark.range(30_000)
    edges = nodes.filter("id > 0").selectExpr("id - 1 AS a", "id AS b")
    assert (
        connected_components(nodes, edges, "id").select("component").distinct().count()
        == 1
    )


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(InputError, match="More than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_cluster_requires_configured_checkpoint_dir():
    fake_spark, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch"}
    )
    assert (
        [session.get_shared_folder(fake_spark)]
        == checkpoint_dirs
        == ["hdfs:///scratch"]
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            session.get_shared_folder(make_fake_session(master, {})[0])
