"""Tests for top-k search, using brute-force pairwise scoring as the reference."""

import math

import numpy as np

from rotorlake.llm import ball_tree
from rotorlake.llm.top_k import (
    TOP_INNER_PRODUCTS_SQL,
    exact_top_k,
    quantise_embeddings,
    top_inner_products,
)
from rotorlake.sources.tables import create_local_df
from tests.llm.support import assert_matches_corpus_sql, with_clashing_columns
from tests.support import assert_same_rows, get_dataset_dir


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id bigint, vector array<bigint>")
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def test_handles_ties_and_edge_cases_across_shard_batches(spark):
    rows = list(enumerate(np.random.default_rng(0).integers(-3, 4, (300, 4)).tolist()))
    rows += [(vec_id, [3, 3, -3, 0]) for vec_id in range(300, 450)]
    rows += [
        (-20, []),
        (460, [5]),
        (480, [2**30 + 1, 1, 0, 0, 7]),
        (481, [2**30 + 3, 1]),
    ]
    edge_case_rows = [
        (None, [9, 9]),
        (500, None),
        (520, [9, None]),
        rows[0],
        (460, [4]),
    ]
    queries = [row for row in rows if row[0] % 20 == 0]
    result_df = top_inner_products(
        make_vectors_df(spark, queries + edge_case_rows),
        make_vectors_df(spark, rows + edge_case_rows),
        k=5,
        shard_rows=40,
        block_rows=10,
        leaf_rows=4,
    )
    assert_same_rows(result_df, brute_force_top_k(queries, rows, 5))


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    rows = [(1, [1, 2]), (2, [-3, 1]), (3, [0, 0])]
    vectors_df = make_vectors_df(spark, rows)
    empty_df = make_vectors_df(spark, [])
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df), brute_force_top_k(rows, rows, 20)
    )
    assert (
        top_inner_products(vectors_df, empty_df).count()
        == top_inner_products(empty_df, vectors_df).count()
        == 0
    )


def test_quantisation_floors_values_and_drops_invalid_embeddings(spark):
    embeddings = [[0.5, -0.001], [], None, [None], [math.nan], [-math.inf, 1.0], [3e38]]
    df = create_local_df(
        spark, enumerate(embeddings), "vec_id bigint, embedding array<float>"
    )
    assert_same_rows(
        quantise_embeddings(with_clashing_columns(df)), [(0, [32, -1]), (1, [])]
    )


def test_bounds_and_shared_score_thresholds_prune_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-99, 99, (20, 8)), 100, 0) + rng.integers(
        -3, 4, (2000, 8)
    )
    ids = np.arange(2000)
    tree = ball_tree.build(vectors, leaf_rows=16)

    def run_search(score_thresholds):
        search = ball_tree.TopKSearch(ids[::100], vectors[::100], score_thresholds, k=5)
        search.visit(tree, ids, vectors)
        return search

    baseline = run_search(np.full(20, ball_tree.NO_SCORE))
    warm_started = run_search(baseline.floors)
    assert warm_started.n_scored < baseline.n_scored < 0.6 * 20 * 2000
    assert (warm_started.best_ids == baseline.best_ids).all()


def test_supplied_embeddings_match_reference_sql(spark):
    data_dir = get_dataset_dir("sf0.01")
    assert_matches_corpus_sql(
        exact_top_k(spark, data_dir), TOP_INNER_PRODUCTS_SQL, data_dir
    )
