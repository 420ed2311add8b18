import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from linktide.llm import jobs, vantage
from linktide.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from linktide.llm.vantage import find_pairs_within_distance, hamming_links
from linktide.plans.literals import literal_table
from linktide.plans.staging import stage
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    find_component_roots,
    sorted_rows,
    generate_text,
    write_corpus,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints by random walks flipping 1-6 bits per step, so many pairs fall at the distance threshold."""
    rng, points = random.Random(1), set()
    while len(points) < count:
        point = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 30])):
            points.add(
                point := point
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    return np.array(sorted(points), np.uint64)


def brute_force_close_pairs(points: np.ndarray, max_distance: int) -> set:
    return set(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
            ).tolist(),
        )
    )


@given(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=40))
def test_fingerprint_matches_reference_implementation(text):
    assert fingerprint(text.encode()) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("distance", [0, 4, 9])
def test_pruned_search_finds_all_close_pairs(distance):
    points = generate_clustered_fingerprints(3_000)
    indices = np.arange(len(points))
    actual = {
        tuple(sorted(pair))
        for block in find_pairs_within_distance(points, indices, indices, distance)
        for pair in zip(*block)
    }
    assert {pair for pair in actual if pair[0] != pair[1]} == brute_force_close_pairs(
        points, distance
    )


@pytest.mark.parametrize("distance", [1, 4, 200])
def test_deep_trees_find_all_close_pairs_among_near_duplicates(monkeypatch, distance):
    monkeypatch.setattr(vantage, "LEAF_ROWS", 1)
    monkeypatch.setattr(vantage, "LEAF_PAIRS", 64)
    near_duplicates = np.array(
        [1 << low | 1 << high for low, high in combinations(range(0, 64, 3), 2)],
        np.uint64,
    )
    points = np.unique(
        np.concatenate(
            [
                generate_clustered_fingerprints(300),
                near_duplicates,
                np.arange(128, dtype=np.uint64),
            ]
        )
    )
    indices = np.arange(len(points))
    actual = {
        pair
        for block in find_pairs_within_distance(points, indices, indices, distance)
        for pair in zip(*block)
    }
    assert {pair for pair in actual if pair[0] < pair[1]} == brute_force_close_pairs(
        points, distance
    )


def test_large_search_prunes_most_comparisons(monkeypatch):
    comparison_counts = []

    def count_comparisons(points, queries, leaf, max_distance):
        comparison_counts.append(len(queries) * len(leaf))
        return ()

    monkeypatch.setattr(vantage, "_compare", count_comparisons)
    points = np.random.default_rng(0).integers(2**64, size=1 << 17, dtype=np.uint64)
    indices = np.arange(len(points))
    list(find_pairs_within_distance(points, indices, indices, 4))
    assert sum(comparison_counts) < 0.1 * len(points) ** 2


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 5, 9])
def test_close_pairs_are_routed_to_a_common_tile(distance):
    near_duplicates = np.array(
        [1 << low | 1 << high for low, high in combinations(range(0, 64, 3), 2)],
        np.uint64,
    )
    points = np.unique(
        np.concatenate([generate_clustered_fingerprints(600), near_duplicates])
    )
    assignments = (
        vantage.ShardPartitioner(points, 40, distance)
        .visits(pa.array(points.view(np.int64)))
        .to_pylist()
    )
    routes = [
        {(assignment["home"], assignment["shard"]) for assignment in point_assignments}
        for point_assignments in assignments
    ]
    for left, right in brute_force_close_pairs(points, distance):
        assert any(
            (shard, home_shard) in routes[right] for home_shard, shard in routes[left]
        )


@pytest.mark.parametrize("levels", [2, 5, 10])
def test_row_replication_scales_with_tree_depth_not_shard_count(levels):
    points = np.random.default_rng(0).integers(
        2**64, size=48 << levels, dtype=np.uint64
    )
    assignments = vantage.ShardPartitioner(points, 64, 4).visits(
        pa.array(points[:100].view(np.int64))
    )
    assert len(assignments.flatten()) <= 100 * (3 + 2 * levels)


def test_sharded_links_match_brute_force_components(spark):
    points = generate_clustered_fingerprints(2_000)
    signed_points = points.view(np.int64).tolist()
    links_df = hamming_links(
        stage(literal_table(spark, list(zip(signed_points)), "fingerprint bigint")),
        4,
        shard_rows=150,
    )
    index_by_point = {point: index for index, point in enumerate(signed_points)}
    actual = find_component_roots(
        len(points),
        ((index_by_point[src], index_by_point[dst]) for src, dst in links_df.collect()),
    )
    assert actual == find_component_roots(
        len(points), brute_force_close_pairs(points, 4)
    )


def test_dense_cluster_produces_few_links_per_member(spark):
    cluster_rows = [(1 << low | 1 << high,) for low, high in combinations(range(60), 2)]
    links_df = hamming_links(
        stage(literal_table(spark, cluster_rows, "fingerprint bigint")), 4
    )
    assert len(cluster_rows) - 1 <= links_df.count() < 10 * len(cluster_rows)


def test_simhash_groups_match_brute_force(spark, tmp_path, both_plans):
    base_words = generate_text(0, 900).split()
    texts = [" ".join(base_words[: len(base_words) - 3 * i]) for i in range(40)] + [
        generate_text(seed, seed) for seed in range(1, 30)
    ]
    texts += [texts[45].upper()] * 30 + [None, "", "\n"]
    random.Random(2).shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    roots = find_component_roots(
        len(texts), brute_force_close_pairs(np.array(fingerprints, np.uint64), 4)
    )
    assert len(set(roots)) < len(set(fingerprints))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]
    report_df = jobs.simhash_groups(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    assert sorted_rows(report_df) == sorted_rows(expected)


def test_dedup_keeps_one_row_per_edge_case_group_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (None, generate_text(-3, 70))]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        set(EDGE_CASE_DOCUMENTS) - {(9_002, ""), (9_003, " \t\n")}
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0
