"""Test SimHash fingerprints and connected components against reference implementations."""

import random

import numpy as np
import pytest
import xxhash

from feedscope.llm import clusters, simhash
from feedscope.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    with_near_duplicates,
)
from tests.llm.samples import ROWS, id_sort_key, collect_checked_records, table, utf8


def fingerprint(text):
    words = utf8(text).lower().split()
    shingles = [
        b" ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(fingerprints):
    components = []
    for node in fingerprints:
        adjacent = [
            comp
            for comp in components
            if any(((node ^ member) % 2**64).bit_count() <= 4 for member in comp)
        ]
        components = [comp for comp in components if comp not in adjacent] + [
            frozenset({node}.union(*adjacent))
        ]
    return set(components)


@pytest.fixture(scope="module")
def expected():
    """Map each text to its expected fingerprint and component ID."""
    fingerprints = {text: fingerprint(text) for _, text in ROWS}
    component_ids = {}
    for comp in connected_components(fingerprints.values()):
        component_ids.update(
            dict.fromkeys(
                comp,
                min(
                    id_sort_key(doc_id)
                    for doc_id, text in ROWS
                    if fingerprints[text] in comp
                ),
            )
        )
    assert len(set(component_ids.values())) < len(component_ids) - 10
    return {text: (value, component_ids[value]) for text, value in fingerprints.items()}


def test_edge_cases_match_reference(docs, expected):
    for row in collect_checked_records(with_near_duplicates(docs)):
        assert (row["fingerprint"] % 2**64, row["component_id"]) == expected[
            row["text"]
        ]


def test_keeps_lowest_id_per_component(docs, expected):
    deduplicated = drop_near_duplicates(docs).collect()
    assert len(deduplicated) == len(
        connected_components({value for value, _ in expected.values()})
    )
    assert all(id_sort_key(row.doc_id) == expected[row.text][1] for row in deduplicated)


def test_chains_and_dense_clusters_with_fine_buckets_small_tiles_and_contraction(
    spark, monkeypatch
):
    monkeypatch.setattr(simhash, "PART_ROWS", 16)
    monkeypatch.setattr(clusters, "LINKS_PER_TASK", 100)
    rng, fingerprints = random.Random(3), [2**64 - 1]
    for _ in range(300):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4] * 30 + [5])))
        )
    fingerprints += [
        sum(1 << bit for bit in rng.sample(range(24), rng.randrange(9)))
        for _ in range(300)
    ]
    fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64)).tolist()
    edges = find_near_duplicate_edges(
        spark.createDataFrame(fingerprints, "long").toDF("fingerprint"), 10**7, 4, 32
    )
    actual = (
        clusters.find_clusters(edges).toPandas().groupby("cluster").node.agg(frozenset)
    )
    assert set(actual) == {
        comp for comp in connected_components(fingerprints) if len(comp) > 1
    }


def test_empty_table(spark):
    assert with_near_duplicates(table(spark, [])).collect() == []
