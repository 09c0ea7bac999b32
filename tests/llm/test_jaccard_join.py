"""Test the Jaccard join against a brute-force all-pairs comparison, and its steps in isolation."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rotorlake.llm import jaccard_join
from rotorlake.llm.components import connected_components
from rotorlake.llm.jaccard_join import JaccardJoin, jaccard_components
from rotorlake.llm.partenum import PartEnum
from rotorlake.sources.tables import create_local_df
from tests.llm.support import documents, random_text, read_dataset_rows
from tests.support import assert_same_rows, get_dataset_dir


def shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return {tuple(words[start : start + shingle_size]) for start in starts}


def find_similar_pairs(rows, shingle_size, threshold_pct):
    shingle_sets = [
        (doc_id, shingles(text, shingle_size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(
        sorted(shingle_sets, key=lambda row: row[0]), 2
    ):
        sizes = sorted([len(left), len(right)])
        if sizes[0] and 100 * sizes[0] >= threshold_pct * sizes[1]:
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (sum(sizes) - overlap):
                yield left_id, right_id, overlap / (sum(sizes) - overlap)


def brute_force_clusters(rows, shingle_size, threshold_pct):
    parent = {doc_id: doc_id for doc_id, _ in rows}

    def find_root(node):
        return node if parent[node] == node else find_root(parent[node])

    for left_id, right_id, _ in find_similar_pairs(rows, shingle_size, threshold_pct):
        low, high = sorted([find_root(left_id), find_root(right_id)])
        parent[high] = low
    return [
        (doc_id, len(shingles(text, shingle_size)), find_root(doc_id))
        for doc_id, text in rows
    ]


def make_near_duplicate_chains(seed, n_texts, n_words):
    """Generate chains of near-duplicates, each changing a few words of an earlier text."""
    rng = random.Random(seed)
    texts = [random_text(seed, n_words).split()]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = [f"new{len(texts)}"]
        texts.append(words)
    return [" ".join(words) for words in texts]


def assign_random_ids(texts):
    return list(
        zip(random.Random(0).sample(range(-999, 999), len(texts)), texts, strict=True)
    )


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10", "1"])
@pytest.mark.parametrize(("parts", "tolerated"), [(1, 0), (3, 1), (5, 2)])
def test_similar_sets_share_more_signatures_than_can_be_pruned(
    threshold, parts, tolerated
):
    scheme = PartEnum(Fraction(threshold), parts, tolerated)
    rng = np.random.default_rng(0)
    for overlap in [*range(1, 200), 1000, 20_000]:
        union = rng.integers(0, 2**64, int(overlap / scheme.threshold), np.uint64)
        for n_left_only in {0, int(rng.integers(0, len(union) - overlap + 1))}:
            sets = union[: n_left_only + overlap], union[n_left_only:]
            left, right = (
                {b: rest for b, *rest in scheme.sign(np.sort(hashes))}
                for hashes in sets
            )
            band = min(max(left), max(right))
            shared_signatures = np.intersect1d(left[band][1], right[band][1])
            assert len(shared_signatures) > max(left[band][0], right[band][0])


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(64), 64)
    edges = [sorted(pair) for pair in zip(path, path[1:], strict=False)]
    edges += [(leaf, 500) for leaf in range(100, 200)]
    components_df = connected_components(
        create_local_df(spark, edges, "low bigint, high bigint")
    )
    expected = [(0, node) for node in range(1, 64)] + [
        (100, n) for n in [*range(101, 200), 500]
    ]
    assert_same_rows(components_df, expected)


def test_edge_cases_and_neighbourhoods_spanning_multiple_blocks(
    spark, nothing_fits_broadcast
):
    words = random_text(7, 13).split()
    long_text = random_text(8, 50_000)
    boilerplate = random_text(9, 80)
    texts = [
        *make_near_duplicate_chains(1, 120, 100),
        *(f"{boilerplate} {random_text(seed, 6)}" for seed in range(100, 140)),
        *["the same text again"] * 30,
        *[
            None,
            None,
            "",
            " \t\n",
            "One",
            "oNE",
            "one two",
            "one\ntwo ",
            "É",
            "é",
            "one\xa0two",
        ],
        *(" ".join(words[:n]) for n in (10, 11, 12)),
        *[long_text, long_text + " more", long_text[:200_000]],
    ]
    rows = [
        *assign_random_ids(texts),
        (None, "one"),
        (5000, "one"),
        (5000, "one"),
        (5000, "one two"),
    ]
    result_df = JaccardJoin(3, 0.9, block_shingles=5_000).components(
        documents(spark, rows)
    )
    assert_same_rows(result_df, brute_force_clusters(rows, 3, 90))


def test_texts_sharing_only_boilerplate_skip_blockwise_comparison(spark, monkeypatch):
    boilerplate, compared_ids = random_text(3, 70), []
    unrelated_rows = [
        (1000 + n, f"{boilerplate} {random_text(1000 + n, 30)}") for n in range(300)
    ]
    rows = [*assign_random_ids(make_near_duplicate_chains(4, 60, 100)), *unrelated_rows]

    def spy_open_tiles(members, layout, open_tiles=jaccard_join._open_tiles):
        compared_ids.extend(doc_id for (doc_id,) in members.select("doc_id").collect())
        return open_tiles(members, layout)

    monkeypatch.setattr(jaccard_join, "_open_tiles", spy_open_tiles)
    result_df = JaccardJoin(block_shingles=900).components(documents(spark, rows))
    assert_same_rows(result_df, brute_force_clusters(rows, 5, 80))
    assert compared_ids and max(compared_ids) < 1000


def test_pairs_include_all_links_between_distinct_shingle_sets(spark):
    rows = assign_random_ids(make_near_duplicate_chains(2, 60, 120))
    duplicates = [(2000, rows[0][1]), (2001, rows[0][1].upper())]
    pairs_df = JaccardJoin(block_shingles=4_000).pairs(
        documents(spark, rows + duplicates)
    )
    expected = [
        *find_similar_pairs(rows, 5, 80),
        *((rows[0][0], doc_id, 1.0) for doc_id, _ in duplicates),
    ]
    assert len(expected) > 50
    assert_same_rows(pairs_df, expected)


def test_counts_each_link_once_including_exact_duplicates(spark):
    texts = make_near_duplicate_chains(5, 60, 120)
    rows = assign_random_ids(
        [*texts, *texts[:9], *texts[:3], random_text(6, 40), None, "", ""]
    )
    rows.append((None, texts[0]))
    degrees = Counter(
        doc_id for *link, _ in find_similar_pairs(rows, 5, 80) for doc_id in link
    )
    docs_df = documents(
        spark, [*rows, rows[0], (rows[1][0], "zzz is the greater text")]
    )
    counts_df = JaccardJoin(block_shingles=4_000).link_counts(docs_df)
    assert degrees.total() > 200
    assert_same_rows(counts_df, [(doc_id, degrees[doc_id]) for doc_id, _ in rows])


@pytest.mark.parametrize("result", [JaccardJoin.components, JaccardJoin.link_counts])
def test_empty_input(spark, result):
    assert result(JaccardJoin(), documents(spark, [])).count() == 0


def test_sample_dataset_matches_brute_force(spark):
    data_dir = get_dataset_dir("sf0.01")
    rows = read_dataset_rows(data_dir, "documents", "doc_id", "text")
    assert_same_rows(
        jaccard_components(spark, data_dir), brute_force_clusters(rows, 3, 90)
    )
