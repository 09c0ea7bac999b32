"""An incremental index of sparse suffix arrays, stored as LSM-style levels.

Every window of `min_bytes` bytes selects a *minimizer*: of the suffixes that start in its first
half, the one whose prefix has the smallest hash. That hash is stored in the `name` field. Identical
windows have the same minimizer hash and adjacent windows usually share a minimizer, so sorting the
minimizers by hash groups all long matches, with about one entry per fourteen bytes of text.

Each new batch is sorted this way and merge-scanned against all levels. Suffixes from different
documents that share a hash are reported as *candidate matches* (`ties`), to be verified against the
text. Levels hold 1, 2, 4, ... batches and are compacted by the logarithmic method (Bentley and
Saxe, 1980), so an entry is rewritten only O(log n) times. It is shuffled once, on insert: levels
are stored with their Spark partitioning, and each task reads only its own partition.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rotorlake.llm import arrays
from rotorlake.llm.corpus import to_utf8_bytes
from rotorlake.llm.storage import Bucketing
from rotorlake.sources.files import NewFolder, exists
from rotorlake.sources.journal import Journal

MIN_BYTES = 50

# A suffix starts at `start`. The windows that select it cover the passage of `length` bytes that
# begins `lead` bytes earlier. Length 0 is a marker for a hash (`name`) whose suffixes have all been
# reported as candidates.
SUFFIX_DTYPE = np.dtype(
    [
        ("name", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("lead", "u1"),
        ("length", "u1"),
    ]
)

# Hashes only generate candidates. At this width, one in forty collides on 100 TB of text.
_HASH_BITS = 48

# Bytes of text whose suffixes a task sorts at once, and how many windows fit in the CPU cache.
_BLOCK_BYTES = 4 << 20
_CHUNK_WINDOWS = 1 << 15

_BUCKETS_PER_PARTITION = 16

_PACKED_SCHEMA = arrays.get_packed_schema(SUFFIX_DTYPE)


def _partitions(spark: SparkSession, buckets: int) -> int:
    """Return the partition count for `buckets`, at least `spark.sql.shuffle.partitions`."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, buckets // _BUCKETS_PER_PARTITION)


def _select_minimizers(
    text: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix hash of each suffix in a chunk and the minimizer offset of each window."""
    prefix_len = min_bytes // 2 - 1
    words = np.ndarray(len(text) - 7, "<u8", text, strides=1) * arrays.GOLDEN_GAMMA
    words ^= words >> 29
    hashes = np.zeros(len(text) - prefix_len + 1, np.uint64)
    for offset in [*range(0, prefix_len - 8, 8), prefix_len - 8]:
        hashes += words[offset : offset + len(hashes)]
        hashes *= arrays.GOLDEN_GAMMA
    offset_bits = 64 - _HASH_BITS
    hashes >>= offset_bits
    minima = (hashes << offset_bits) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, min_bytes - prefix_len + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return hashes, (minima & ((1 << offset_bits) - 1)).view(np.int64)


def _extract_minimizer_suffixes(
    doc_ids: np.ndarray, texts: pa.Array, min_bytes: int
) -> np.ndarray:
    """Return the minimizer suffixes of `texts`, ordered by position."""
    text, bounds = arrays.flatten_bytes(texts)
    suffix_arrays = [np.empty(0, SUFFIX_DTYPE)]
    for offset in range(0, len(text) - min_bytes + 1, _CHUNK_WINDOWS):
        hashes, minimizers = _select_minimizers(
            text[offset : offset + _CHUNK_WINDOWS + min_bytes - 1], min_bytes
        )
        run_starts = arrays.run_starts(minimizers)
        start = offset + minimizers[run_starts]
        row = np.searchsorted(bounds, start, "right") - 1
        span_start = np.maximum(offset + run_starts, bounds[row])
        span_end = offset + np.append(run_starts[1:], len(minimizers)) - 1 + min_bytes
        length = np.minimum(span_end, bounds[row + 1]) - span_start
        fields = [
            hashes[start - offset],
            doc_ids[row],
            start - bounds[row],
            start - span_start,
            length,
        ]
        suffix_arrays.append(
            np.rec.fromarrays(fields, dtype=SUFFIX_DTYPE)[length >= min_bytes]
        )
    return np.concatenate(suffix_arrays)


def _merge_scan(suffixes: np.ndarray, n_incoming: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs; return a new level of the first `n_incoming` entries, and the candidates.

    A matched hash is reduced to a single marker in the level, however many documents share it.
    """
    order = np.argsort(suffixes["name"], kind="stable")
    suffixes = suffixes.take(order)
    run_starts = arrays.run_starts(suffixes["name"])
    sizes = np.diff(run_starts, append=len(suffixes))
    is_marker = suffixes["length"] == 0
    other_doc = is_marker | (
        suffixes["doc_id"] != np.repeat(suffixes["doc_id"][run_starts], sizes)
    )
    is_match = np.repeat(np.logical_or.reduceat(other_doc, run_starts), sizes)
    candidates = suffixes.compress(is_match & ~is_marker)

    is_incoming = order < n_incoming
    marker_idx = np.flatnonzero(is_match & is_incoming)
    marker_idx = marker_idx[arrays.run_starts(suffixes["name"][marker_idx])]
    for field in SUFFIX_DTYPE.names[1:]:
        suffixes[field][marker_idx] = 0
    is_match[marker_idx] = False
    return suffixes.compress(is_incoming & ~is_match), candidates


def _pack_into_buckets(
    level: np.ndarray, candidates: np.ndarray, buckets: int
) -> list[pa.RecordBatch]:
    """Bucket level entries by hash, and candidates by document to avoid skew from hot hashes."""
    packed = {
        "level": arrays.pack_records(level, arrays.hash64(level["name"]) % buckets),
        "ties": arrays.pack_records(
            candidates, arrays.hash64(candidates["doc_id"]) % buckets
        ),
    }
    return [
        rows.append_column("kind", pa.repeat(kind, len(rows)))
        for kind, rows in packed.items()
    ]


def _build_sorted_runs(
    min_bytes: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in arrays.slices_by_bytes(batch["text"], _BLOCK_BYTES):
            doc_ids = batch["doc_id"][block].to_numpy()
            texts = batch["text"][block]
            suffixes = _extract_minimizer_suffixes(doc_ids, texts, min_bytes)
            yield from _pack_into_buckets(
                *_merge_scan(suffixes, len(suffixes)), buckets
            )


def _pack_by_document(bucket: pa.Table) -> pa.Table:
    suffixes = arrays.unpack_records(bucket, SUFFIX_DTYPE)
    return pa.Table.from_batches(
        [arrays.pack_records(suffixes, suffixes["doc_id"], per_row=None)]
    )


class SuffixIndex:
    """A suffix index persisted in a directory, which later runs can reopen and extend.

    Every level is hash-partitioned into `buckets` buckets, and a task holds one bucket of all
    levels in memory, so allow one bucket per few megabytes of expected text. An existing index
    keeps its stored settings. A batch is committed once its journal record is written, so a failed
    `add` can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        index_path: str,
        buckets: int,
        min_bytes: int = MIN_BYTES,
    ) -> None:
        if not 18 <= min_bytes <= 168:
            raise ValueError("min_bytes must be from 18 to 168")
        self._spark, self._folder = spark, index_path
        self._journal = Journal(spark, f"{index_path}/_batches")
        initial_state = {"buckets": buckets, "min_bytes": min_bytes, "levels": []}
        state = self._journal.latest() or initial_state
        self.buckets = state["buckets"]
        self.min_bytes = state["min_bytes"]
        self._levels = [(path, n_batches) for path, n_batches in state["levels"]]
        self.partitions = state.get("partitions") or _partitions(spark, self.buckets)
        self._bucketing = Bucketing("level_key", self.partitions)
        # Journal records without `partitions` list unbucketed levels, which remain until compacted.
        self._plain = state.get("plain", [path for path, _ in self._levels])
        self._own: dict[str, NewFolder] = {}

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [n_batches for _, n_batches in self._levels]

    def _read(self, paths: list[str], kind: str) -> DataFrame:
        folders = [f"{path}/kind={kind}" for path in paths]
        existing = [folder for folder in folders if exists(self._spark, folder)]
        return (
            self._spark.read.schema(_PACKED_SCHEMA)
            .parquet(*existing)
            .withColumn("kind", F.lit(kind))
        )

    def _read_levels(self, paths: list[str]) -> Iterator[DataFrame]:
        """Yield each non-empty level, partitioned by `key`."""
        schema = StructType.fromDDL(f"{_PACKED_SCHEMA}, level_key bigint")
        columns = [
            F.col("level_key").alias("key"),
            *SUFFIX_DTYPE.names,
            F.lit("level").alias("kind"),
        ]
        for path in paths:
            if path in self._plain:
                yield self._read([path], "level").repartition(self.partitions, "key")
            elif exists(self._spark, folder := f"{path}/kind=level"):
                yield self._bucketing.read(self._spark, folder, schema).select(columns)

    def add(self, batch: DataFrame) -> None:
        """Index the `text` of a batch of documents, skipping rows with a null `doc_id`."""
        retained = list(self._levels)
        merge_paths = []
        level_size = 1
        while retained and retained[-1][1] == level_size:
            merge_paths.append(retained.pop()[0])
            level_size *= 2
        buckets = self.buckets
        schema = f"{_PACKED_SCHEMA}, kind string"

        def scan_bucket(incoming: pa.Table, existing: pa.Table) -> pa.Table:
            is_level = pc.field("kind") == "level"
            suffixes = arrays.unpack_records(incoming.filter(is_level), SUFFIX_DTYPE)
            n_incoming = len(suffixes)
            suffixes = np.append(
                suffixes, arrays.unpack_records(existing, SUFFIX_DTYPE)
            )
            scanned = pa.Table.from_batches(
                _pack_into_buckets(*_merge_scan(suffixes, n_incoming), buckets)
            )
            return pa.concat_tables(
                [scanned, incoming.filter(~is_level).cast(scanned.schema)]
            )

        texts = batch.select(
            F.col("doc_id").cast("bigint"), to_utf8_bytes().alias("text")
        ).dropna()
        # Blocks determine a suffix's shuffle key, so they must be deterministic on task retry.
        texts = texts.sortWithinPartitions("doc_id", "text")
        runs = texts.mapInArrow(
            partial(_build_sorted_runs, self.min_bytes, buckets), schema
        )
        # A union preserves partitioning when all of its inputs are co-partitioned.
        runs = runs.repartition(self.partitions, "key")
        incoming = reduce(
            DataFrame.unionByName, self._read_levels(merge_paths), runs
        ).groupBy("key")
        level_dfs = [*self._read_levels([path for path, _ in retained])] or [
            self._read([], "level")
        ]
        existing = reduce(DataFrame.unionByName, level_dfs).groupBy("key")
        scanned = incoming.cogroup(existing).applyInArrow(scan_bucket, schema)
        # Candidates are keyed by document; bucketing on that would make each task write all buckets.
        level_key = F.when(F.col("kind") == "level", F.col("key"))
        folder = NewFolder(self._spark, self._folder)
        self._bucketing.write(
            scanned.withColumn("level_key", level_key), folder.path, "kind"
        )

        levels = [*retained, (folder.path, level_size)]
        settings = {
            "buckets": buckets,
            "min_bytes": self.min_bytes,
            "partitions": self.partitions,
        }
        self._journal.append({**settings, "levels": levels, "plain": self._plain})
        self._levels, self._own[folder.path] = levels, folder
        for path in self._own.keys() & merge_paths:
            self._own.pop(path).remove("kind=level")

    def ties(self) -> DataFrame:
        """Return suffixes whose hash also occurs in another document, one packed row per document."""
        records = map(self._journal.read, range(self._journal.count()))
        candidates = self._read([record["levels"][-1][0] for record in records], "ties")
        return candidates.groupBy("key").applyInArrow(_pack_by_document, _PACKED_SCHEMA)
