"""Mix sources according to target weights, producing shards of fixed-length word blocks.

1. Concatenate each source's documents in hash order and split them into blocks.
2. Sample how many slots of each output shard go to each source. The counts are multinomial,
   conditioned on the per-source totals, so sampling noise never moves a source off its target.
3. Assign the nth slot of a source the nth block of a pseudorandom permutation. Each epoch has its
   own permutation, so blocks are sampled without replacement within an epoch.
4. Join slots to blocks by index.

These steps use only word counts. Text is not shuffled until `SourceMix.blocks` is evaluated.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rotorlake.llm.corpus import WORD_PATTERN, null_to_empty, read_corpus, row_key
from rotorlake.llm.expressions import let
from rotorlake.llm.storage import store
from rotorlake.operators.lookup import join_lookup
from rotorlake.operators.ordering import with_exclusive_cumsum

type Weights = Mapping[str | None, float] | Sequence[float]

_SHUFFLE_ROUNDS = 32
_DRAWS_PER_ROW = 1_024
_DRAWS_PER_TASK = 8_192


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through a permutation of [0, `size`) seeded by `key`, without a lookup table.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012).
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        should_swap = F.xxhash64(key, round_number, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("bigint"), swap_or_not)


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _exclusive_cumsum(amount: Column | str, *order_by: Column | str) -> Column:
    """Sum `amount` over the preceding rows of the sources table, which has one row per source."""
    preceding_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.coalesce(F.sum(amount).over(preceding_window), F.lit(0))


def _source_weight(weights: Weights) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    return F.get(
        F.lit([float(weight) for weight in weights]), F.col("number") % len(weights)
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's index (`number`), `source_size` and `target` word count.

    Sources reach their caps in order of cap-to-weight ratio. Capping any prefix of that order and
    distributing the remaining words gives a lower bound on the words per unit of weight. The bound
    is exact for the correct prefix, so the maximum over all prefixes is the true value.
    """
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("number", source_index).withColumn(
        "weight", _source_weight(weights)
    )
    weight = F.col("weight")
    global_window = Window.partitionBy()
    cap = F.when(weight > 0, F.col("source_size") * float(max_epochs)).otherwise(0.0)
    order_by = [F.try_divide(cap, weight), "number"]
    remaining_words = F.sum("source_size").over(
        global_window
    ) * share - _exclusive_cumsum(cap, *order_by)
    remaining_weight = F.sum(weight).over(global_window) - _exclusive_cumsum(
        weight, *order_by
    )
    levels = sources.withColumn(
        "level", F.try_divide(remaining_words, remaining_weight)
    )
    target = F.least(cap, F.max("level").over(global_window) * weight)
    return levels.select("source", "number", "source_size", target.alias("target"))


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word quota, block and draw counts, and global word and draw offsets."""
    size = F.greatest("source_size", F.lit(1))
    quota = F.floor("target")
    n_blocks = _div(size + block_words - 1, block_words)
    draws = _div(quota, size) * n_blocks + _div(
        quota % size + block_words - 1, block_words
    )
    return sources.withColumns(
        {"quota": quota, "n_blocks": n_blocks, "draws": draws}
    ).withColumns(
        {
            "first_word": _exclusive_cumsum("source_size", "number"),
            "first_draw": _exclusive_cumsum("draws", "number"),
            "all_draws": F.sum("draws").over(Window.partitionBy()),
        }
    )


def _pack_documents(doc_sizes: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pack documents into blocks, returning one row per document and `block`.

    Each row maps `length` words at document offset `start` to block offset `position`.
    """
    order_by = ["number", F.xxhash64("key", F.lit(seed)), "key"]
    non_empty = doc_sizes.filter(F.col("size") > 0).select(
        "key", "number", "size", "first_word"
    )
    doc_offsets = with_exclusive_cumsum(non_empty, order_by, F.col("size"), "before")
    offset = F.col("before") - F.col("first_word")
    size = F.col("size")
    blocks = F.sequence(_div(offset, block_words), _div(offset + size - 1, block_words))
    relative_offset = offset - F.col("block") * block_words
    position = F.greatest(relative_offset, F.lit(0))
    start = F.greatest(-relative_offset, F.lit(0))
    return doc_offsets.withColumn("block", F.explode(blocks)).select(
        "key",
        "number",
        "block",
        position.alias("position"),
        start.alias("start"),
        F.least(block_words - position, size - start).alias("length"),
    )


def _num_sampling_tasks(sources: DataFrame) -> int:
    """Return the number of tasks to use for computing the permutations.

    Each small row expands into many draws, so Spark's size-based partitioning would use far too
    few tasks.
    """
    shuffle_partitions = int(
        sources.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_draws = sources.agg(F.sum("draws")).first()[0] or 0
    return min(total_draws // _DRAWS_PER_TASK + 1, shuffle_partitions)


def _count_slots_per_shard(
    sources: DataFrame, shard_blocks: int, seed: int, n_tasks: int
) -> DataFrame:
    """Return the sorted array of `slots` allocated to each source in each `shard`."""
    last_draw = F.col("draws") - 1
    batches = sources.filter(last_draw >= 0).withColumn(
        "run", F.explode(F.sequence(F.lit(0), last_draw, F.lit(_DRAWS_PER_ROW)))
    )
    draws = batches.repartition(n_tasks, "number", "run").withColumn(
        "ticket",
        F.explode(
            F.sequence("run", F.least(F.col("run") + _DRAWS_PER_ROW - 1, last_draw))
        ),
    )
    global_slot = permute_index(
        F.col("first_draw") + F.col("ticket"), F.col("all_draws"), F.lit(seed)
    )
    assignments = draws.select("number", global_slot.alias("place"))
    shards = assignments.groupBy(
        "number", _div(F.col("place"), shard_blocks).alias("shard")
    )
    return shards.agg(
        F.sort_array(F.collect_list(F.col("place") % shard_blocks)).alias("slots")
    )


def _assign_blocks_to_slots(
    shard_slots: DataFrame,
    sources: DataFrame,
    block_words: int,
    seed: int,
    n_tasks: int,
) -> DataFrame:
    """Assign a `block` to each slot, along with its source's remaining word quota (`room`)."""
    shard_offsets = with_exclusive_cumsum(
        shard_slots, ["number", "shard"], F.size("slots"), "before"
    )
    joined = join_lookup(shard_offsets, sources, ["number"], "inner").repartition(
        n_tasks, "number", "shard"
    )
    slots = joined.select("*", F.posexplode("slots").alias("nth", "slot"))
    draw_index = F.col("before") - F.col("first_draw") + F.col("nth")
    slots = slots.withColumns(
        {
            "epoch": _div(draw_index, F.col("n_blocks")),
            "turn": draw_index % F.col("n_blocks"),
        }
    )
    index_in_epoch = F.col("turn")
    n_full_blocks = _div(F.col("source_size"), block_words)
    permuted_index = permute_index(
        index_in_epoch, n_full_blocks, F.xxhash64("source", "epoch", F.lit(seed))
    )
    remaining_quota = (
        F.col("quota")
        - F.col("epoch") * F.col("source_size")
        - index_in_epoch * block_words
    )
    block = (
        F.when(index_in_epoch < n_full_blocks, permuted_index)
        .otherwise(index_in_epoch)
        .alias("block")
    )
    return slots.select(
        "shard", "slot", "source", "number", block, remaining_quota.alias("room")
    )


@dataclass(frozen=True)
class SourceMix:
    """A mix of `documents`, with their `sizes` and the segments (`pieces`) in each slot."""

    documents: DataFrame
    sizes: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `source` per document."""
        sampled_words = self.pieces.groupBy("key").agg(F.sum("length").alias("taken"))
        usage = self.sizes.join(sampled_words, "key", "left").fillna(0, "taken")
        return usage.select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def blocks(self) -> DataFrame:
        """Return `shard`, `slot`, `source`, `doc_ids`, `n_words` and `text` for each output block.

        Whitespace after each word is preserved, and documents in a block are newline-separated.
        """
        segment = F.struct("shard", "slot", "position", "start", "length")
        segments_by_doc = self.pieces.groupBy("key").agg(
            F.collect_list(segment).alias("pieces")
        )
        texts = self.documents.select(row_key("source").alias("key"), "source", "text")

        def with_text(words: Column) -> Column:
            def extract_text(segment: Column) -> Column:
                start = (segment.start + 1).cast("int")
                length = segment.length.cast("int")
                return F.array_join(F.slice(words, start, length), "")

            return F.transform(
                "pieces",
                lambda segment: segment.withField("text", extract_text(segment)),
            )

        words = F.regexp_extract_all("text", F.lit(rf"{WORD_PATTERN}\s*"), 0)
        segments = texts.join(segments_by_doc, "key").select(
            "key.doc_id", "source", F.inline(let(words, with_text))
        )
        parts = F.sort_array(
            F.collect_set(F.struct("position", "doc_id", "length", "text"))
        )
        blocks = segments.groupBy("shard", "slot", "source").agg(parts.alias("parts"))
        last_part = F.element_at("parts", -1)
        return blocks.select(
            "shard",
            "slot",
            "source",
            F.col("parts.doc_id").alias("doc_ids"),
            (last_part.position + last_part.length).alias("n_words"),
            F.array_join("parts.text", "\n").alias("text"),
        )


def mix_sources(
    documents: DataFrame,
    weights: Weights = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2,
    block_words: int = 1_024,
    shard_blocks: int = 1_024,
    seed: int = 0,
) -> SourceMix:
    """Sample `share` times the corpus word count by weight, capping each source at `max_epochs`.

    `weights` is either a mapping by source or a sequence that is cycled over the sources in code
    point order, nulls last. A capped source's shortfall is redistributed to the others by weight.
    Each source contributes its target word count, rounded down; only its last block and last draw
    may be partial. The result is deterministic for given rows and seed, regardless of partitioning.

    Null is a valid `source` and a valid `doc_id`. Null or blank texts have size 0 and are never
    sampled; long texts span multiple blocks. Rows are deduplicated by ID, source and text. Other
    columns are ignored, and empty input produces an empty mix.
    """
    word_count = (
        F.regexp_count(null_to_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = store(
        documents.select(
            row_key("source").alias("key"), "source", word_count
        ).distinct()
    )
    sources = store(
        _with_quotas(
            _compute_source_targets(doc_sizes, weights, share, max_epochs), block_words
        )
    )
    # Wrap the join key in a struct to make the join null-safe.
    keyed = [df.withColumn("name", F.struct("source")) for df in (doc_sizes, sources)]
    doc_sizes = join_lookup(keyed[0], keyed[1].drop("source"), ["name"], "inner")

    n_tasks = _num_sampling_tasks(sources)
    shard_slots = _count_slots_per_shard(sources, shard_blocks, seed, n_tasks)
    slots = _assign_blocks_to_slots(shard_slots, sources, block_words, seed, n_tasks)
    segments = slots.join(
        _pack_documents(doc_sizes, block_words, seed), ["number", "block"]
    )
    segments = segments.withColumn(
        "length", F.least("length", F.col("room") - F.col("position"))
    )
    return SourceMix(documents, doc_sizes, segments.filter(F.col("length") > 0))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document usage for a mix of 150% of the corpus with source weights 5, 2, 1."""
    return mix_sources(read_corpus(spark, data_dir)).usage()
