import numpy as np
import pytest

from linktide.llm import embedding_dedup, jobs
from linktide.llm.embedding_dedup import (
    PStableLSH,
    collision_probability,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import (
    make_documents_df,
    find_component_roots,
    sorted_rows,
    write_corpus,
)

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def generate_cluster(
    rng, num_vectors: int, spread: float, dimensions: int = 24
) -> np.ndarray:
    centre = rng.standard_normal(dimensions)
    noise = (
        spread * rng.standard_normal((num_vectors, dimensions)) / np.sqrt(dimensions)
    )
    return (centre / np.linalg.norm(centre) + noise) * rng.uniform(
        0.1, 9, (num_vectors, 1)
    )


def brute_force_dedup(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = find_component_roots(len(unit_vectors), np.argwhere(adjacency))
    return sorted_rows(
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in enumerate(roots)
    )


def test_collision_probability_matches_simulation():
    rng = np.random.default_rng(0)
    same_bucket = (
        np.floor(rng.standard_normal(200_000) * 0.7 / 2 + rng.random(200_000)) == 0
    )
    assert collision_probability(0.7, 2) == pytest.approx(same_bucket.mean(), abs=0.005)


@pytest.mark.parametrize("vectors", [0, 10**3, 10**10])
def test_false_negative_rate_is_bounded_for_any_table_size(vectors):
    lsh = PStableLSH.tuned(vectors, 0.98, 1e-4)
    assert (
        1 - collision_probability(0.2, lsh.width) ** lsh.projections
    ) ** lsh.tables <= 1e-4


def test_pairs_near_similarity_threshold_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = np.vstack(
        [generate_cluster(rng, 1 + cluster_id % 7, 0.14) for cluster_id in range(100)]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    corpus_dir = write_corpus(
        tmp_path, embeddings=zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    assert sorted_rows(jobs.embedding_groups(spark, corpus_dir)) == brute_force_dedup(
        vectors.astype(float), labels
    )


def test_skewed_buckets_transitive_chains_and_duplicates_match_brute_force(
    spark, as_if_large
):
    rng = np.random.default_rng(2)
    arc = np.zeros((25, 24))
    arc[:, 0], arc[:, 1] = np.cos(0.15 * np.arange(25)), np.sin(0.15 * np.arange(25))
    vectors = np.vstack(
        [
            generate_cluster(rng, 90, 0.11),
            generate_cluster(rng, 60, 0.03),
            arc,
            np.tile(arc[3], (40, 1)),
        ]
    )
    embeddings_df = make_documents_df(
        spark,
        ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())),
        SCHEMA,
    )
    result_df = find_near_duplicate_vectors(
        embeddings_df, miss_chance=1e-7, tile_rows=16
    )
    assert sorted_rows(result_df) == brute_force_dedup(vectors, np.zeros(len(vectors)))


def test_large_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    original_compare = embedding_dedup._compare_in_tiles
    comparison_dfs = []

    def spy(*args):
        comparison_dfs.append(original_compare(*args))
        return comparison_dfs[-1]

    monkeypatch.setattr(embedding_dedup, "_compare_in_tiles", spy)
    vectors = generate_cluster(np.random.default_rng(3), 3_000, 0.005).tolist()
    result_df = find_near_duplicate_vectors(
        make_documents_df(
            spark,
            ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors)),
            SCHEMA,
        )
    )
    assert sorted_rows(result_df.select("n_links", "component_id").distinct()) == [
        (2_999, 0)
    ]
    assert comparison_dfs[0].count() == 0


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ] + [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows] + [
        (33, 0, 33, True),
        (34, 0, 34, True),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e200, 2e200], 1),
        (None, [1e-200, 2e-200], 1),
    ]
    rows += [(33, [1.0, 2.0, 0.0], 1), (34, [1.0, 2.0], 2)]
    expected_duplicates = [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    assert sorted_rows(
        find_near_duplicate_vectors(
            make_documents_df(spark, rows, SCHEMA), within="label"
        )
    ) == sorted_rows(expected_singletons + expected_duplicates)


def test_empty_input_returns_no_groups(spark):
    assert (
        find_near_duplicate_vectors(make_documents_df(spark, [], SCHEMA)).count() == 0
    )
