"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

from __future__ import annotations

import random

import pytest
import xxhash

from termwatch.llm import simhash
from termwatch.llm.components import EDGE_SCHEMA, find_connected_components
from tests.colleges import table
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    add_conflicting_columns,
    words,
)


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingle_starts = range(max(len(tokens) - 2, 1)) if tokens else []
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(tokens[n : n + 3]), 42):064b}"
        for n in shingle_starts
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def smallest_reachable(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def group_by_hamming_distance(fingerprints, max_distance):
    edges = [
        (a, b)
        for a, x in fingerprints
        for b, y in fingerprints
        if (x ^ y).bit_count() <= max_distance
    ]
    return smallest_reachable(edges)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    base_text = words(rng, 400)
    texts = [f"{base_text} {words(rng, n % 9)}" for n in range(40)] + [
        "Same, SAME text"
    ] * 40
    texts += [words(rng, n) for n in range(30)] + [
        "same, same\x0btext",
        "É",
        "é",
        "a\xa0b c",
    ]
    return [*enumerate(texts, start=-5), *make_edge_case_rows(900)]


def test_groups_match_all_pairs_comparison(spark, rows, scattered):
    groups = simhash.find_near_duplicate_groups(
        add_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    fingerprints = [
        (doc_id, fingerprint(text)) for doc_id, text in rows if doc_id is not None
    ]
    roots = group_by_hamming_distance(fingerprints, 2)
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sorted(actual) == sorted(
        (doc_id, value, roots[doc_id]) for doc_id, value in fingerprints
    )
    assert len({value for doc_id, value in fingerprints if roots[doc_id] == -5}) > 5


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(0, 9), (2, 3), (3, 500), (5, 20)]
)
def test_oversized_shards_preserve_connectivity(
    spark, scattered, monkeypatch, max_distance, shard_size
):
    rng = random.Random(max_distance)
    fingerprints = [2**64 - 1, 0]
    for _ in range(250):
        flipped_bits = rng.sample(range(64), max_distance + rng.randint(0, 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_rows = (
        (n, 0, (value + 2**63) % 2**64 - 2**63) for n, value in enumerate(fingerprints)
    )
    fingerprints_df = table(
        spark, "doc_id long, version int, fingerprint long", *signed_rows
    )
    monkeypatch.setattr(simhash, "simhash_fingerprints", lambda *_: fingerprints_df)

    groups_df = simhash.find_near_duplicate_groups(
        fingerprints_df, 3, max_distance, shard_size
    )
    expected = group_by_hamming_distance(list(enumerate(fingerprints)), max_distance)
    assert dict(collect_sorted_rows(groups_df, "doc_id", "component_id")) == expected


def test_keeps_one_row_per_group(spark, rows):
    result = simhash.drop_near_duplicates(
        add_conflicting_columns(make_documents_df(spark, rows))
    ).collect()
    roots = group_by_hamming_distance(
        [(n, fingerprint(text)) for n, text in rows if n is not None], 2
    )
    assert sorted(row.doc_id for row in result) == sorted(set(roots.values()))
    assert all((row.doc_id, row.text) in rows for row in result)
    assert_conflicting_columns_preserved(result)


def test_long_chain_and_large_star_each_form_one_component(spark, scattered):
    chain = random.Random(3).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1300)),
        (8, 8),
    ]
    components_df = find_connected_components(table(spark, EDGE_SCHEMA, *edges))
    assert dict(collect_sorted_rows(components_df)) == {
        n: r for n, r in smallest_reachable(edges).items() if n != r
    }


def test_rejects_max_distance_too_large_to_guarantee_shared_byte(spark):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_groups(make_documents_df(spark, []), max_distance=8)
