"""Tests for SimHash clustering, checked against brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    connected_components,
    documents,
    nulls_last,
    prose,
    simhash_of,
    count_text_shuffles,
    with_conflicting_columns,
)
from tests.support import create_df, load, collect_sorted, uses_jobs
from wearcast.llm import queries, simhash
from wearcast.operators.joins import BROADCAST_SETTING
from wearcast.session import materialize


def expected_clusters(rows):
    """Return (doc_id, fingerprint, smallest doc_id in cluster, cluster size) for each row."""
    fingerprints = [simhash_of(text) for _, text in rows]
    component = connected_components(fingerprints, 4)
    members = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        members.setdefault(component[fingerprint], []).append(doc_id)
    clusters = [members[component[fingerprint]] for fingerprint in fingerprints]
    return [
        (doc_id, fingerprint, min(cluster, key=nulls_last), len(cluster))
        for (doc_id, _), fingerprint, cluster in zip(rows, fingerprints, clusters)
    ]


def corpus():
    original = prose(1, 900)
    texts = [f"{original} {prose(n, n % 9)}" for n in range(40)] + [
        prose(n, 60) for n in range(40)
    ]
    texts += [
        original.upper(),
        *EDGE_CASE_TEXTS,
        *["copy of a short text"] * 50,
        prose(2, 60_000),
    ]
    null_id_rows = [(None, original), *[(None, prose(77, 30))] * 2]
    return [
        *enumerate(texts, -5),
        *null_id_rows,
        *[(999, prose(88, 30))] * 3,
        (999, prose(99, 30)),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_similar_pairs_produce_same_components_as_brute_force(scattered, radius):
    rng = random.Random(radius)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(200):
        flipped_bits = rng.sample(range(64), rng.randint(1, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values += [values[2] ^ (rng.getrandbits(9) << 55) for _ in range(150)]
    signed = {(value + 2**63) % 2**64 - 2**63 for value in values}

    pairs = collect_sorted(
        simhash.find_similar_pairs(
            create_df(scattered, "fingerprint bigint", zip(signed)), radius
        )
    )
    assert all(((a ^ b) % 2**64).bit_count() <= radius for a, b in pairs)
    assert len(pairs) < 10 * len(signed)
    labels = {value: value for value in signed}
    while unmerged_pairs := [(a, b) for a, b in pairs if labels[a] != labels[b]]:
        for a, b in unmerged_pairs:
            labels[a] = labels[b] = min(labels[a], labels[b])
    assert labels == connected_components(signed, radius)


def test_clusters_match_reference_on_edge_case_rows(spark):
    rows = corpus()
    actual = simhash.near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    unsigned = [
        (doc_id, fingerprint % 2**64, *cluster)
        for doc_id, fingerprint, *cluster in actual
    ]
    assert Counter(unsigned) == Counter(expected_clusters(rows))


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = corpus()
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    clusters = expected_clusters(rows)
    component = connected_components(
        [fingerprint for _, fingerprint, *_ in clusters], 4
    )
    expected = {
        (component[fingerprint], min_id) for _, fingerprint, min_id, _ in clusters
    }
    assert deduplicated_df.columns == docs.columns
    actual = [
        (component[simhash_of(row.text)], row.doc_id)
        for row in deduplicated_df.collect()
    ]
    assert Counter(actual) == Counter(expected)


def test_text_is_shuffled_once_when_duplicates_exceed_broadcast_threshold(
    spark, capsys
):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "4000")
    rows = [(n, prose(n % 3, 30)) for n in [0, *range(600)]]
    deduplicated_df = simhash.drop_near_duplicates(
        materialize(documents(session, rows))
    )
    assert count_text_shuffles(deduplicated_df, capsys) == 1
    assert collect_sorted(deduplicated_df, "doc_id") == [(0,), (1,), (2,)]


def test_empty_input_produces_no_clusters(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0
    assert simhash.drop_near_duplicates(documents(spark, [])).count() == 0


@uses_jobs(queries.simhash_groups)
def test_sample_document_clusters_match_brute_force(runs, data_dir):
    rows = list(load(data_dir, "documents")[["doc_id", "text"]].itertuples(index=False))
    expected = [
        (doc_id, f"{value:016x}", *cluster)
        for doc_id, value, *cluster in expected_clusters(rows)
    ]
    assert sorted(runs[queries.simhash_groups].itertuples(index=False)) == sorted(
        expected
    )
