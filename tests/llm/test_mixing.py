"""Test source targets against iterative reallocation, and mixed blocks against their documents."""

import math
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from rotorlake.llm.mixing import mix_sources, permute_index, source_mix
from tests.llm.support import assert_no_python_udfs, documents, read_dataset_rows
from tests.support import assert_same_rows, collect_records, get_dataset_dir


def expected_source_targets(sizes, weights, budget_ratio=1.5):
    capped = {}
    while True:
        uncapped = [
            source for source in sizes if source not in capped and weights.get(source)
        ]
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(capped.values())
        targets = {
            s: remaining_budget * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        newly_capped = {
            s: 2.0 * sizes[s] for s in uncapped if targets[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return dict.fromkeys(sizes, 0.0) | capped | targets
        capped |= newly_capped


def assert_usage_matches_targets(usage, rows, weights=None):
    doc_sizes = {
        (doc_id, s): len((text or "").encode().split()) for doc_id, text, _, s in rows
    }
    source_sizes, sampled_words = Counter(), Counter()
    for (_, source), size in doc_sizes.items():
        source_sizes[source] += size
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = expected_source_targets(
        source_sizes, weights or dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    assert len(usage) == len(doc_sizes)
    for row in usage:
        source = row["source"]
        assert (row["size"], row["source_size"]) == (
            doc_sizes[row["doc_id"], source],
            source_sizes[source],
        )
        assert row["target"] == pytest.approx(targets[source])
        epochs = row["target"] / max(source_sizes[source], 1)
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= math.ceil(epochs) * row["size"]
        )
        sampled_words[source] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 1 for source, target in targets.items()
    )


def make_numbered_document(doc_id, n_words, source):
    return doc_id, " \n".join(f"{doc_id}:{n}" for n in range(n_words)), None, source


ROWS = [
    *(
        make_numbered_document(
            n, 7 * n % 90, ["hot", "hot", "a", "Z", "é", None][n % 6]
        )
        for n in range(200)
    ),
    make_numbered_document(200, 20_000, "hot"),
    make_numbered_document(None, 3, "tiny"),
    (201, None, None, "void"),
    (202, " \t", None, "a"),
]


def test_different_keys_produce_different_permutations(spark):
    sizes_df = (
        spark.range(1, 70).toDF("size").withColumn("key", F.explode(F.lit([1, 2])))
    )
    permuted_indices = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1),
        lambda i: permute_index(i, F.col("size"), F.col("key")),
    )
    permutations = [
        tuple(row[0]) for row in sizes_df.select(permuted_indices).collect()
    ]
    assert all(sorted(order) == list(range(len(order))) for order in permutations)
    assert len(set(permutations)) > len(permutations) - 4


def test_blocks_contain_exactly_the_sampled_words(spark, nothing_fits_broadcast):
    mix = mix_sources(
        documents(spark, ROWS + ROWS[5:9]), block_words=16, shard_blocks=500
    )
    usage = collect_records(mix.usage())
    blocks = collect_records(mix.blocks())
    assert_usage_matches_targets(usage, ROWS)
    assert_no_python_udfs(mix.blocks())

    word_counts = Counter(word for block in blocks for word in block["text"].split())
    words_per_doc = Counter(word.partition(":")[0] for word in word_counts.elements())
    assert words_per_doc == {
        str(row["doc_id"]): row["taken"] for row in usage if row["taken"]
    }
    assert max(word_counts.values()) == 2
    assert all(len(block["text"].split()) == block["n_words"] <= 16 for block in blocks)
    assert max(Counter(b["source"] for b in blocks if b["n_words"] < 16).values()) <= 2
    assert sorted(b["shard"] * 500 + b["slot"] for b in blocks) == list(
        range(len(blocks))
    )

    hot_counts = Counter(block["shard"] for block in blocks if block["source"] == "hot")
    full_shard_counts = [hot_counts[shard] for shard in range(len(blocks) // 500)]
    assert len(set(full_shard_counts)) > 1
    assert all(
        abs(count - 500 * hot_counts.total() / len(blocks)) < 50
        for count in full_shard_counts
    )


def test_mix_with_explicit_weights_is_independent_of_partitioning(spark):
    weights = {"hot": 3, None: 0.1, "a": 0, "absent": 9}
    docs_df = documents(spark, ROWS)
    usage = mix_sources(docs_df, weights, block_words=50).usage().toArrow()
    assert_usage_matches_targets(usage.to_pylist(), ROWS, weights)
    assert_same_rows(
        mix_sources(docs_df.repartition(7), weights, block_words=50).usage(), usage
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_empty_input_or_null_text_produces_no_blocks(spark, rows):
    mix = mix_sources(documents(spark, rows))
    assert_usage_matches_targets(collect_records(mix.usage()), rows)
    assert mix.blocks().count() == 0


def test_sample_dataset_usage_matches_targets(spark):
    data_dir = get_dataset_dir("sf0.01")
    rows = read_dataset_rows(data_dir, "documents", "doc_id", "text", "lang", "source")
    assert_usage_matches_targets(collect_records(source_mix(spark, data_dir)), rows)
