"""Exact Jaccard self-join on word shingles, with near-duplicate clustering.

1. Deduplicate identical shingle sets, keeping the smallest `doc_id`.
2. Count PartEnum signatures across the corpus. Similar sets share several signatures, so each set
   can drop its most frequent ones, which come from boilerplate and empty parts.
3. Group documents into *neighbourhoods* by the `pivot` of each remaining signature, the smallest
   `doc_id` that has it. Every similar pair shares a neighbourhood, without enumerating pairs.
4. Compare the members of each neighbourhood in tiles of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rotorlake.functions.names import make_unique_names, quoted
from rotorlake.functions.numeric import varies
from rotorlake.llm import arrays
from rotorlake.llm.bloom import BloomFilter
from rotorlake.llm.components import connected_components
from rotorlake.llm.corpus import null_to_empty, read_corpus, to_utf8_bytes
from rotorlake.llm.partenum import PartEnum, shingle_set
from rotorlake.llm.storage import Store, store, temporary_store

# A member's weight is its shingle count plus this overhead, which also caps members per block.
_MEMBER_WEIGHT = 400

# Up to this many blocks, comparing all pairs is cheaper than pruning candidates first.
_FEW_BLOCKS = 16

_MAX_BLOCK_BYTES = 4 << 20
_MAX_MATRIX_CELLS = 1 << 22


def _iter_shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    return (shingle_set(text.as_py(), words) for text in texts)


def _summarise_shingle_sets(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        summaries = [
            (len(s), xxh3_128_digest(s))
            for s in _iter_shingle_sets(batch["text"], words)
        ]
        sizes, digests = map(list, zip(*summaries, strict=True))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "digest": digests}
        )


def _sign(
    words: int, scheme: PartEnum, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in arrays.slices_by_bytes(batch["text"], _MAX_BLOCK_BYTES):
            doc_ids, sets = batch["doc_id"][block].to_pylist(), _iter_shingle_sets(
                batch["text"][block], words
            )
            rows = [
                (doc_id, *band_signatures)
                for doc_id, shingles in zip(doc_ids, sets, strict=True)
                for band_signatures in scheme.sign(shingles)
            ]
            if rows:
                columns = [pa.array(column) for column in zip(*rows, strict=True)]
                yield pa.record_batch(columns, ["doc_id", "band", "spare", "signature"])


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    row_idx = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    _, shingle_idx, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    shared_mask = is_shared[shingle_idx]
    row_idx = row_idx[shared_mask]
    col_idx = (is_shared.cumsum() - 1)[shingle_idx[shared_mask]]
    overlaps = np.zeros((len(sets), len(sets)), np.int32)
    n_columns = is_shared.sum()
    chunk_size = _MAX_MATRIX_CELLS // len(sets) + 1
    for start in range(0, n_columns, chunk_size):
        in_chunk = (start <= col_idx) & (col_idx < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _compute_similarities(
    words: int, threshold: Fraction, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's sorted ids and similarity matrix, with values below `threshold` set to 0."""
    tile = tile.sort_by("doc_id")
    sets = list(_iter_shingle_sets(tile["text"], words))
    sizes = np.array([max(len(shingles), 1) for shingles in sets], np.float64)
    overlaps = _intersection_sizes(sets)
    similarity = np.add.outer(sizes, sizes)
    similarity -= overlaps
    np.divide(overlaps, similarity, out=similarity)
    # Both sides are correctly rounded quotients of small integers, so the comparison is exact.
    similarity[similarity < float(threshold)] = 0
    return tile["doc_id"].to_numpy(), similarity


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node index for each node of a small graph."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots


def _count_similar_documents(
    words: int, threshold: Fraction, tile: pa.Table
) -> pa.Table:
    """Sum `copies` over each tile member's similar sets, skipping pairs counted in other tiles."""
    tile = tile.sort_by("doc_id")
    doc_ids, similarity = _compute_similarities(words, threshold, tile)
    already_compared = (
        _intersection_sizes([pivots.values.to_numpy() for pivots in tile["earlier"]])
        > 0
    )
    side = tile["side"].to_numpy()
    is_new_match = (similarity > 0) & np.not_equal.outer(side, side) & ~already_compared
    return pa.table(
        {"doc_id": doc_ids, "partners": is_new_match @ tile["copies"].to_numpy()}
    )


def _assign_block(n_blocks: Column | str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id", F.lit(seed)), n_blocks)


def _open_tiles(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in a neighbourhood, except those within its main `component`.

    Each pair of members has different `side` values in only one of the tiles they share.
    """
    is_main = F.col("component") == F.col("main")
    n_open = F.col("open_blocks")
    own_block = F.when(is_main, n_open + _assign_block("main_blocks")).otherwise(
        _assign_block(n_open)
    )
    n_paired_blocks = F.when(is_main, n_open).otherwise(n_open + F.col("main_blocks"))
    block_pairs = members.join(layout, "pivot").withColumns(
        {"own": own_block, "met": F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))}
    )
    tile = F.array(F.least("own", "met"), F.greatest("own", "met"))
    side = F.when(F.col("own") == F.col("met"), F.col("doc_id")).otherwise(F.col("own"))
    return block_pairs.select("pivot", tile.alias("tile"), "doc_id", side.alias("side"))


def _with_component_label(df: DataFrame, star_edges: DataFrame, name: str) -> DataFrame:
    labels = star_edges.select(F.col("high").alias("doc_id"), F.col("low").alias(name))
    return df.join(labels, "doc_id", "left").withColumn(
        name, F.coalesce(name, "doc_id")
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose `words`-word shingle sets have Jaccard similarity >= `threshold`.

    Text is split on ASCII whitespace, with A-Z lower-cased, and shingles are compared by 64-bit
    hash. A text with fewer than `words` words is a single shingle, and long texts are not
    truncated. Null or blank texts and rows with a null `doc_id` never match. Rows that share an id
    are treated as one document, which can match on any of their texts. Columns other than `doc_id`
    and `text` are ignored, and empty input returns an empty result.

    Each task compares at most two blocks of about `block_shingles` shingles at a time.
    """

    words: int = 5
    threshold: float = 0.8
    block_shingles: int = 400_000

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    def _texts_and_sets(
        self, documents: DataFrame, persist: Store
    ) -> tuple[DataFrame, DataFrame]:
        """Return the texts with a non-null id, and each row's shingle count and `original`.

        `original` is the smallest `doc_id` with the same non-empty set, or else the row's own id.
        """
        texts = documents.select(
            F.col("doc_id").cast("bigint"), to_utf8_bytes().alias("text")
        )
        schema = "doc_id bigint, n_shingles bigint, digest binary"
        digests = persist(
            texts.mapInArrow(partial(_summarise_shingle_sets, self.words), schema)
        )
        min_ids = persist(digests.groupBy("digest").agg(F.min("doc_id").alias("first")))
        is_duplicate = (F.col("n_shingles") > 0) & (F.col("first") < F.col("doc_id"))
        original = (
            F.when(is_duplicate, F.col("first"))
            .otherwise(F.col("doc_id"))
            .alias("original")
        )
        sets = digests.join(min_ids, "digest").select("doc_id", "n_shingles", original)
        return texts.dropna(), persist(sets)

    def _members(self, texts: DataFrame, sets: DataFrame, persist: Store) -> DataFrame:
        """Return each member's `pivot`, `doc_id`, `weight` and neighbourhood size in `blocks`."""
        schema = "doc_id bigint, band bigint, spare bigint, signature array<bigint>"
        band_signatures = texts.mapInArrow(
            partial(_sign, self.words, PartEnum(self._fraction)), schema
        )
        signatures = band_signatures.withColumn("signature", F.explode("signature"))
        counts = signatures.groupBy("signature").agg(
            F.count("*").alias("holders"), F.min("doc_id").alias("pivot")
        )
        shared_signatures = signatures.join(
            persist(counts.filter(F.col("holders") > 1)), "signature"
        )
        # All sets drop signatures in the same order, so a similar pair retains its last shared one.
        frequency_window = Window.partitionBy("doc_id", "band").orderBy(
            F.desc("holders"), "pivot"
        )
        retained = (
            shared_signatures.groupBy("doc_id", "band", "spare", "holders", "pivot")
            .count()
            .withColumn("so_far", F.sum("count").over(frequency_window))
            .filter(F.col("so_far") > F.col("spare"))
        )
        distinct_sets = sets.filter(F.col("doc_id") == F.col("original"))
        weight = (F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight")
        members = retained.join(distinct_sets, "doc_id").select(
            "pivot", "doc_id", weight
        )
        members = persist(members.distinct())
        sizes = members.groupBy("pivot").agg(
            F.count("*").alias("size"), self._blocks(F.sum("weight")).alias("blocks")
        )
        return persist(
            members.join(persist(sizes.filter(F.col("size") > 1).drop("size")), "pivot")
        )

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.block_shingles)

    def _layout(self, members: DataFrame) -> DataFrame:
        """Return the block layout of each neighbourhood with more than one component.

        `main` is the largest component by weight. `main_blocks` and `open_blocks` count the blocks
        inside and outside it.
        """
        weights = members.groupBy("pivot", "component").agg(
            F.sum("weight").alias("weight")
        )
        layout = weights.groupBy("pivot").agg(
            F.max(F.struct("weight", "component"))["component"].alias("main"),
            self._blocks(F.max("weight")).alias("main_blocks"),
            self._blocks(F.sum("weight") - F.max("weight")).alias("open_blocks"),
        )
        return layout.filter(F.col("open_blocks") > 0)

    def _contenders(
        self, members: DataFrame, texts: DataFrame, persist: Store
    ) -> DataFrame:
        """Keep members that share enough shingles with other components in their neighbourhood.

        Only these can match across components. This prunes neighbourhoods formed by boilerplate
        alone.
        """
        words, (numerator, denominator) = self.words, self._fraction.as_integer_ratio()

        @F.arrow_udf("array<bigint>")
        def extract_shingles(texts: pa.Array) -> pa.Array:
            sets = [
                shingles.view(np.int64) for shingles in _iter_shingle_sets(texts, words)
            ]
            return pa.array(sets, pa.list_(pa.int64()))

        member_shingles = members.join(texts, "doc_id").select(
            *members.columns, F.explode(extract_shingles("text")).alias("shingle")
        )
        shingle_flags = member_shingles.groupBy("pivot", "shingle").agg(
            varies("component").alias("contested")
        )
        shared = member_shingles.join(
            persist(shingle_flags.filter("contested")),
            ["pivot", "shingle"],
            "left_semi",
        )
        meets_threshold = (
            F.col("count") * denominator
            >= (F.col("weight") - _MEMBER_WEIGHT) * numerator
        )
        return (
            shared.groupBy(*members.columns)
            .count()
            .filter(meets_threshold)
            .drop("count")
        )

    def _spanning_links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return a spanning forest of each tile's matches, with at most one edge per member."""
        compare = partial(_compute_similarities, self.words, self._fraction)

        def find_spanning_edges(tile: pa.Table) -> pa.Table:
            doc_ids, similarity = compare(tile)
            roots = doc_ids[_find_component_roots(similarity > 0)]
            return pa.table(
                {"low": roots[roots < doc_ids], "high": doc_ids[roots < doc_ids]}
            )

        grouped = tiles.join(texts, "doc_id").groupBy("pivot", "tile")
        return grouped.applyInArrow(find_spanning_edges, "low bigint, high bigint")

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest connected id).

        Multi-block neighbourhoods are first split at random twice, which connects large clusters
        of near-duplicates in linear time. Only members still in different components are then
        compared block by block.
        """
        with temporary_store(documents.sparkSession) as persist:
            texts, sets = self._texts_and_sets(documents, persist)
            members = self._members(texts, sets, persist)
            candidates, _ = BloomFilter.of(members, "doc_id").split(texts, "doc_id")
            texts = persist(candidates.join(members, "doc_id", "left_semi"))
            block_ids = F.array_distinct(
                F.array(_assign_block("blocks", 1), _assign_block("blocks", 2))
            )
            tiles = members.select(
                "pivot", F.explode(block_ids).alias("tile"), "doc_id"
            )
            duplicates = sets.filter(F.col("original") < F.col("doc_id")).select(
                "original", "doc_id"
            )
            star_edges = connected_components(
                self._spanning_links(tiles, texts).union(duplicates), persist
            )

            multi_block_members = members.filter(F.col("blocks") > 1)
            if not multi_block_members.isEmpty():
                members = persist(
                    _with_component_label(multi_block_members, star_edges, "component")
                )
                layout = persist(self._layout(members))
                if not layout.filter(F.col("open_blocks") > _FEW_BLOCKS).isEmpty():
                    members = persist(self._contenders(members, texts, persist))
                    layout = persist(self._layout(members))
                edges = self._spanning_links(_open_tiles(members, layout), texts)
                star_edges = connected_components(edges.union(star_edges), persist)
            return store(
                _with_component_label(sets.drop("original"), star_edges, "component_id")
            )

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return matching pairs as `low`, `high` and `similarity`.

        Each distinct set is represented by its smallest id, and its exact duplicates pair only
        with that id. All matches between distinct sets are returned, so the output is quadratic in
        the size of a near-duplicate cluster.
        """
        compare = partial(_compute_similarities, self.words, self._fraction)

        def find_pairs(tile: pa.Table) -> pa.Table:
            doc_ids, similarity = compare(tile)
            low, high = np.nonzero((similarity > 0) & np.less.outer(doc_ids, doc_ids))
            columns = [doc_ids[low], doc_ids[high], similarity[low, high]]
            return pa.table(columns, ["low", "high", "similarity"])

        with temporary_store(documents.sparkSession) as persist:
            texts, sets = self._texts_and_sets(documents, persist)
            members = self._members(texts, sets, persist).withColumn(
                "component", F.col("doc_id")
            )
            tiles = _open_tiles(members, persist(self._layout(members)))
            grouped = tiles.join(texts, "doc_id").groupBy("pivot", "tile")
            matches = grouped.applyInArrow(
                find_pairs, "low bigint, high bigint, similarity double"
            )
            duplicates = sets.filter(F.col("original") < F.col("doc_id"))
            return store(
                matches.union(
                    duplicates.select("original", "doc_id", F.lit(1.0))
                ).distinct()
            )

    def link_counts(self, documents: DataFrame) -> DataFrame:
        """Count the other documents matching each `doc_id` as `n_links`, including duplicates.

        If rows share an id, only the minimum text is used. Each tile counts its matches instead of
        emitting them, and a pair is counted only in the first neighbourhood containing both
        documents. Runtime is quadratic in the size of a near-duplicate cluster, but not in the
        number of exact duplicates.
        """
        count_matches = partial(_count_similar_documents, self.words, self._fraction)
        pivot_window = Window.partitionBy("doc_id").orderBy("pivot")
        earlier_pivots = F.collect_list("pivot").over(
            pivot_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with temporary_store(documents.sparkSession) as persist:
            unique_docs = persist(
                documents.groupBy("doc_id").agg(F.min("text").alias("text"))
            )
            texts, sets = self._texts_and_sets(unique_docs, persist)
            by_set = sets.groupBy(F.col("original").alias("doc_id"))
            copy_counts = persist(by_set.agg(F.count("*").alias("copies")))
            members = self._members(texts, sets, persist).withColumn(
                "component", F.col("doc_id")
            )
            enriched = members.join(copy_counts, "doc_id").withColumn(
                "earlier", earlier_pivots
            )
            tiles = _open_tiles(members, persist(self._layout(members))).join(
                persist(enriched.select("pivot", "doc_id", "copies", "earlier")),
                ["pivot", "doc_id"],
            )
            grouped = tiles.join(texts, "doc_id").groupBy("pivot", "tile")
            partial_counts = grouped.applyInArrow(
                lambda tile: count_matches(tile), "doc_id bigint, partners bigint"
            )
            partial_counts = partial_counts.union(
                copy_counts.select("doc_id", F.col("copies") - 1)
            )
            totals = partial_counts.groupBy(F.col("doc_id").alias("original"))
            totals = persist(totals.agg(F.sum("partners").alias("n_links")))
            counts = sets.join(totals, "original", "left").select("doc_id", "n_links")
            return store(counts.fillna(0, "n_links"))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, breaking ties by minimum text.

        All columns and all rows with a null `doc_id` are preserved. A Bloom filter avoids
        shuffling most rows.
        """
        key_col, is_root_col, row_col = make_unique_names(
            ["key", "leads", "row"], documents.columns
        )
        doc_id = F.col("doc_id").cast("bigint")
        per_id = self.components(documents).groupBy(
            doc_id.alias(key_col), (F.col("component_id") == doc_id).alias(is_root_col)
        )
        duplicate_ids = store(
            per_id.count()
            .filter(~F.col(is_root_col) | (F.col("count") > 1))
            .drop("count")
        )
        candidates, unaffected = BloomFilter.of(duplicate_ids, key_col).split(
            documents, doc_id
        )
        retained = unaffected.union(
            candidates.join(duplicate_ids, doc_id == F.col(key_col), "left_anti")
        )
        repeated_roots = duplicate_ids.filter(F.col(is_root_col))
        if repeated_roots.isEmpty():
            return retained
        first_row = F.min_by(
            F.struct(*map(quoted, documents.columns)), null_to_empty()
        ).alias(row_col)
        root_rows = candidates.join(
            repeated_roots, doc_id == F.col(key_col), "left_semi"
        )
        return retained.union(
            root_rows.groupBy("doc_id").agg(first_row).select(f"{row_col}.*")
        )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return JaccardJoin(words=3, threshold=0.9).components(read_corpus(spark, data_dir))
