"""Tests for the scoring service's JSON protocol. All request bodies are synthetic."""

import json
import math
import random

import pandas as pd
import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df, load, uses_jobs
from wearcast.plans import scoring, streams
from wearcast.sources.requests import serialize_requests, parse_requests
from wearcast.validation import InputError

FEATURES = ["a", "b"]
VALID_BODY = '{"data": [{"a": 1, "b": 2}]}'
EXPECTED_BY_BODY = {
    VALID_BODY: [[1, 2]],
    '\n{"x": {"é": ["\\""]},\n "data": [{"b": true, "a": false, "c": "text"}]} ': [
        [0, 1]
    ],
    '{"data": [{"a": NaN}, {"b": null}, {}, {"a": -1.5e-3, "b": 1e999}]}': [
        [None, None],
        [None, None],
        [None, None],
        [-0.0015, None],
    ],
    '{"data": [{"a": "x", "a": 3, "\\u0062": 0.30000000000000004}]}': [[3, 0.1 + 0.2]],
    '{"data": 5, "data": [{"a": 1, "b": 2}]}': [[1, 2]],
    '{"data": [{"a": 1, "b": 2}], "data": 5}': "invalid",
    '{"data": [{"a": 3, "a": "x", "b": 1}]}': "invalid",
    '{"data": [{"a": "1", "b": 2}]}': "invalid",
    '{"data": [{"a": "NaN", "b": 2}]}': "invalid",
    '{"data": [{"a": Infinity, "b": 2}]}': "invalid",
    '{"data": [{"a": [1], "b": 2}]}': "invalid",
    '{"data": [{"a": 1, "B": 2}]}': "invalid",
    '{"data": [{"a": 1, "b": 2}, null]}': "invalid",
    '{"data": [{"a": 1, "b": 2}, 3]}': "invalid",
    '{"data": [{"a": 1, "b": 2}, ""]}': "invalid",
    '{"data": [[{"a": 1, "b": 2}]]}': "invalid",
    '{"data": {"a": 1, "b": 2}}': "invalid",
    '{"data": "[{\\"a\\": 1, \\"b\\": 2}]"}': "invalid",
    '{"data": []}': "invalid",
    '{"data": null}': "invalid",
    VALID_BODY[:-1]: "invalid",
    VALID_BODY + " x": "invalid",
    VALID_BODY + ', "end"]': "invalid",
    VALID_BODY.replace('"', "'"): "invalid",
    json.dumps(VALID_BODY): "invalid",
    "": "invalid",
    "null": "invalid",
    "7": "invalid",
    "[1,": "invalid",
    None: "invalid",
    "{}": "no_data",
    "[]": "no_data",
    f"[{VALID_BODY}]": "no_data",
    VALID_BODY.replace("data", "Data"): "no_data",
}


def parse_bodies(spark, bodies):
    requests = create_df(spark, "n int, body string", enumerate(bodies))
    rows = sorted(parse_requests(requests, FEATURES).collect(), key=lambda row: row.n)
    assert all((row.error is None) == (row.vectors is not None) for row in rows)
    return {
        body: row.error_kind or row.vectors
        for body, row in zip(bodies, rows, strict=True)
    }


def test_parses_valid_bodies_and_classifies_errors(spark):
    assert parse_bodies(spark, list(EXPECTED_BY_BODY)) == EXPECTED_BY_BODY


def test_fuzzed_bodies_match_reference_parser(spark):
    rng = random.Random(0)
    valid_bodies = [
        body for body, result in EXPECTED_BY_BODY.items() if isinstance(result, list)
    ]
    bodies = []
    for body in rng.choices(valid_bodies, k=3000):
        offset = rng.randrange(len(body))
        insertion = rng.choice(["", *'{}[]",:\\ 0-e.\tN~'])
        bodies.append(body[:offset] + insertion + body[offset + rng.randrange(3) :])

    def get_expected(body):
        parsed = brute_force.parse_request(body, FEATURES)
        if isinstance(parsed, str):
            return parsed
        return [
            [v if v is not None and math.isfinite(v) else None for v in row]
            for row in parsed
        ]

    assert parse_bodies(spark, bodies) == {body: get_expected(body) for body in bodies}


def test_error_message_lists_missing_features(spark):
    requests = create_df(spark, "body string", [('{"data": [{"c": 1}]}',)])
    assert parse_requests(requests, FEATURES).first().error.endswith(": a, b")


def test_serialization_requires_all_feature_columns(spark):
    with pytest.raises(InputError, match="b"):
        serialize_requests(create_df(spark, "vehicle_id int, a double", []), FEATURES)


@uses_jobs(scoring.pack_feature_requests)
def test_serialized_requests_round_trip_exactly(runs, data_dir):
    actual = runs[scoring.pack_feature_requests].set_index("vehicle_id").sort_index()
    expected = brute_force.known(
        load(data_dir, "fleet_features").set_index("vehicle_id").sort_index()
    )
    records = [row for body in actual.body for row in json.loads(body)["data"]]
    pd.testing.assert_frame_equal(
        pd.DataFrame(records, actual.index, dtype=float), expected, check_exact=True
    )
    assert set(map(len, records)) == set(actual.n_keys) == {60}
    assert list(actual.n_null) == list(expected.isna().sum(axis=1))
    part_files = (runs.folder(scoring.pack_feature_requests) / "requests").glob("*.txt")
    lines = [line for path in part_files for line in path.read_text().splitlines()]
    assert sorted(lines) == sorted(actual.body)


@pytest.fixture(scope="module")
def answers(data_dir):
    return brute_force.score_requests(
        load(data_dir, "score_requests"), load(data_dir, "model_trees")
    )


@uses_jobs(scoring.score_request_batch, streams.score_request_stream)
@pytest.mark.parametrize(
    "job", [scoring.score_request_batch, streams.score_request_stream]
)
def test_each_request_gets_exactly_one_correct_response(job, runs, answers):
    assert_same_rows(runs[job], answers)
    part_files = (runs.folder(job) / "responses").glob("*.json")
    responses = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    request_ids = [response["request_id"] for response in responses]
    assert sorted(request_ids) == sorted(set(answers.request_id))
    assert all(
        ("results" in response) != ("error" in response) for response in responses
    )


@uses_jobs(streams.stream_request_health)
def test_hourly_health_metrics_match_aggregated_responses(runs, answers, data_dir):
    requests = load(data_dir, "score_requests").drop_duplicates("request_id")
    request_hours = requests.assign(
        hour_start=requests.received_at.dt.strftime("%Y-%m-%d %H:00:00")
    )
    expected = (
        answers.merge(request_hours)
        .groupby("hour_start", as_index=False)
        .agg(
            n_requests=("request_id", "nunique"),
            n_failed=("error_kind", "count"),
            n_scored=("failure_probability", "count"),
            n_alarms=("failure_imminent", "sum"),
            mean_probability=("failure_probability", "mean"),
        )
    )
    actual = runs[streams.stream_request_health]
    assert_same_rows(
        actual.assign(hour_start=actual.hour_start.dt.strftime("%F %T")), expected
    )
