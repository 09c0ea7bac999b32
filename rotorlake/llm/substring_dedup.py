"""Remove substrings that already occur in an earlier document, using suffix arrays.

The index returns candidate matches (`ties`): suffixes that share a minimizer hash (`name`). This
module extracts the passages around them and compares them byte for byte, so a hash collision never
causes text to be removed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.llm import arrays
from rotorlake.llm.corpus import read_corpus, to_utf8_bytes
from rotorlake.llm.storage import Bucketing, store, temporary_folder, temporary_store
from rotorlake.llm.suffix_index import MIN_BYTES, SUFFIX_DTYPE, SuffixIndex
from rotorlake.session import new_scratch_path

# Bytes of text whose suffixes or passages one task holds in memory at a time.
BUCKET_BYTES = 4 << 20

# Sample one in N candidates to detect hot hashes, and cap how many of those are broadcast.
_SKEW_SAMPLE_INTERVAL = 64
_MAX_HOT_HASHES = 1_000_000

_PASSAGES_PER_SLICE = 10_000

_SPAN_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), ("length", "i4")])
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent byte spans within each document and return them sorted."""
    doc_ids, doc_idx = np.unique(spans["doc_id"], return_inverse=True)
    starts = (doc_idx << 32) + spans["start"]
    starts, ends = np.sort(starts), np.sort(starts + spans["length"])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    fields = [doc_ids[starts >> 32], starts & 0xFFFFFFFF, ends - starts]
    return np.rec.fromarrays(fields, dtype=_SPAN_DTYPE)


@dataclass(frozen=True)
class _SpanMatcher:
    """Executor-side steps that verify candidate matches and produce duplicate spans."""

    min_bytes: int
    buckets: int

    @property
    def width(self) -> int:
        """The maximum passage length in bytes."""
        return 2 * self.min_bytes - self.min_bytes // 2 + 1

    @property
    def passage(self) -> np.dtype:
        """The dtype of a span with its bytes. `text` is left blank when `repeated` is set."""
        extra_fields = [
            ("repeated", "?"),
            ("name", "u4"),
            ("text", "u1", (self.width,)),
        ]
        return np.dtype(_SPAN_DTYPE.descr + extra_fields)

    def _cut(
        self, text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        padded = np.append(text, np.zeros(self.width, np.uint8))
        mask = np.arange(self.width, dtype=np.uint8) < lengths.astype(np.uint8)[:, None]
        return sliding_window_view(padded, self.width)[starts] * mask

    def _fetched(self, batch: pa.RecordBatch) -> np.ndarray:
        """Extract each candidate's passage from the document text in the same row."""
        suffixes = arrays.unpack_records(batch, SUFFIX_DTYPE)
        text, offsets = arrays.flatten_bytes(batch["text"])
        row, _ = arrays.expand_counts(np.diff(arrays.flatten_bytes(batch["length"])[1]))
        valid = (
            suffixes["start"] - suffixes["lead"] + suffixes["length"]
            <= np.diff(offsets)[row]
        )
        suffixes = suffixes.compress(valid)
        row = row[valid]
        passages = np.zeros(len(suffixes), self.passage)
        for field in ("doc_id", "start", "length", "name"):
            passages[field] = suffixes[field]
        passages["start"] -= suffixes["lead"]
        passages["text"] = self._cut(
            text, offsets[row] + passages["start"], suffixes["length"]
        )
        return passages

    def _windows(self, passages: np.ndarray) -> np.ndarray:
        row, offset = arrays.expand_counts(passages["length"] - self.min_bytes + 1)
        windows = passages.take(row)
        windows["start"] += offset
        windows["length"] = self.min_bytes
        starts = row * self.width + offset
        windows["text"] = self._cut(passages["text"].ravel(), starts, windows["length"])
        return windows

    def _split(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split passages into originals and the merged spans of duplicates in later documents."""
        key_bytes = np.column_stack(
            [passages["text"], passages["length"].astype(np.uint8)]
        )
        buffers = [None, pa.py_buffer(key_bytes.ravel())]
        keys = pa.Array.from_buffers(pa.binary(self.width + 1), len(key_bytes), buffers)
        group_ids = keys.dictionary_encode().indices.to_numpy()
        doc_ids = passages["doc_id"].copy()
        min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        is_duplicate = doc_ids > min_doc_ids[group_ids]
        return passages.compress(~is_duplicate), _merge_spans(
            passages.compress(is_duplicate)
        )

    def _bucket(self, keys: np.ndarray) -> np.ndarray:
        return arrays.hash64(keys) % self.buckets

    def _dealt(self, passages: np.ndarray) -> Iterator[pa.RecordBatch]:
        originals, spans = self._split(passages)
        duplicates = np.zeros(len(spans), self.passage)
        duplicates[list(_SPAN_DTYPE.names)], duplicates["repeated"] = spans, True
        yield arrays.pack_records(originals, self._bucket(originals["name"]))
        yield arrays.pack_records(duplicates, self._bucket(duplicates["doc_id"]))

    def deal(
        self, batch: pa.RecordBatch, hot_hashes: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate a block's passages and bucket them by hash; split hot ones into windows."""
        passages = self._fetched(batch)
        is_hot = np.isin(passages["name"], hot_hashes)
        yield from self._dealt(passages.compress(~is_hot))
        passages = passages.compress(is_hot)
        weights = arrays.hash64(np.arange(self.width)).astype(np.uint32)
        for start in range(0, len(passages), _PASSAGES_PER_SLICE):
            windows = self._windows(passages[start : start + _PASSAGES_PER_SLICE])
            windows["name"] = np.einsum("ij,j->i", windows["text"], weights)
            yield from self._dealt(windows)

    def settle(self, bucket: pa.Table) -> pa.Table:
        """Compare whole passages, then the windows of those that share a hash but differ."""
        passages = arrays.unpack_records(bucket, self.passage)
        known_spans = _merge_spans(passages.compress(passages["repeated"]))
        passages, spans = self._split(passages.compress(~passages["repeated"]))
        span_arrays = [known_spans, spans]
        _, first, group = np.unique(
            passages["name"], return_index=True, return_inverse=True
        )
        multi_doc = (
            np.bincount(group, passages["doc_id"] != passages["doc_id"][first][group])
            > 0
        )
        passages = passages.compress(multi_doc[group])
        n_slices = ceil(len(passages) / _PASSAGES_PER_SLICE)
        for slice_idx in range(n_slices):
            windows = self._windows(
                passages.compress(passages["name"] % n_slices == slice_idx)
            )
            span_arrays.append(self._split(windows)[1])
        spans = np.concatenate(span_arrays)
        return pa.Table.from_batches(
            [arrays.pack_records(spans, self._bucket(spans["doc_id"]))]
        )


def _find_hot_hashes(candidates: DataFrame, crowd: int) -> np.ndarray:
    """Return hashes with roughly `crowd` or more candidates. These only affect partitioning."""

    def sample_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = arrays.flatten_bytes(batch["name"])[0].view(np.int64)
            is_sampled = (
                arrays.hash64(np.arange(len(hashes))) % _SKEW_SAMPLE_INTERVAL == 0
            )
            yield pa.record_batch({"name": hashes[is_sampled]})

    counts = (
        candidates.select("name")
        .mapInArrow(sample_hashes, "name bigint")
        .groupBy("name")
        .count()
    )
    hot = counts.filter(F.col("count") * _SKEW_SAMPLE_INTERVAL >= crowd).orderBy(
        F.desc("count")
    )
    return hot.limit(_MAX_HOT_HASHES).toArrow()["name"].to_numpy().astype(np.uint32)


def _collect_spans_by_document(bucket: pa.Table) -> pa.Table:
    spans = _merge_spans(arrays.unpack_records(bucket, _SPAN_DTYPE))
    doc_starts = arrays.run_starts(spans["doc_id"])
    bounds = [spans["start"], spans["start"] + spans["length"]]
    ranges = pa.StructArray.from_arrays(bounds, ["start", "end"])
    span_lists = pa.ListArray.from_arrays(np.append(doc_starts, len(spans)), ranges)
    return pa.table({"doc_id": spans["doc_id"][doc_starts], "spans": span_lists})


def join_texts(
    candidates: DataFrame, documents: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join candidate matches to their document's `text`. A right join keeps all documents."""
    texts = documents.select(
        F.col("doc_id").alias("key"), to_utf8_bytes().alias("text")
    )
    return candidates.join(texts, "key", how)


def find_repeated_spans(
    candidates: DataFrame,
    n_buckets: int,
    min_bytes: int = MIN_BYTES,
    crowd: int = 2_000,
) -> DataFrame:
    """Return `doc_id` and `spans` for documents that repeat `min_bytes` bytes of an earlier one.

    `candidates` is the output of `join_texts` for an index with the same `min_bytes`. Spans are
    maximal, sorted byte ranges with an exclusive `end`. A hash with roughly `crowd` or more
    candidates is treated as a hot key and spread over all buckets.
    """
    matcher = _SpanMatcher(min_bytes, n_buckets)
    hot_hashes = candidates.sparkSession.sparkContext.broadcast(
        _find_hot_hashes(candidates, crowd)
    )

    def bucket_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in arrays.slices_by_bytes(batch["text"], BUCKET_BYTES):
                yield from matcher.deal(batch[block], hot_hashes.value)

    def verify_matches(bucket: pa.Table) -> pa.Table:
        return matcher.settle(bucket)

    passages = candidates.mapInArrow(
        bucket_passages, arrays.get_packed_schema(matcher.passage)
    )
    spans = passages.groupBy("key").applyInArrow(
        verify_matches, arrays.get_packed_schema(_SPAN_DTYPE)
    )
    return spans.groupBy("key").applyInArrow(
        _collect_spans_by_document, f"doc_id bigint, spans {_SPANS_TYPE}"
    )


def _strip_span_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    stripped = []
    for text, doc_spans in zip(texts, spans, strict=True):
        text, doc_spans = text.as_py(), doc_spans.as_py()
        starts = [0, *(span["end"] for span in doc_spans)]
        ends = [*(span["start"] for span in doc_spans), len(text)]
        stripped.append(
            b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))
        )
    return pa.array(stripped, pa.binary())


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove spans from each row; return `doc_id`, `n_bytes`, `spans` and the `kept` bytes."""
    joined = documents.select("doc_id", to_utf8_bytes().alias("text")).join(
        spans, "doc_id", "left"
    )
    removed_spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    return joined.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_bytes"),
        removed_spans.alias("spans"),
        F.arrow_udf(_strip_span_bytes, "binary")("text", removed_spans).alias("kept"),
    )


def _store_with_texts(
    candidates: DataFrame, documents: DataFrame, index: SuffixIndex
) -> tuple[DataFrame, DataFrame]:
    """Materialize `join_texts` once; return the joined candidates and all documents with an id.

    The documents keep the join's partitioning by id, so joining spans does not reshuffle them.
    """
    spark = documents.sparkSession
    # Each task sorts for both the join and the write, so halve its input, down to one bucket.
    n_partitions = min(2 * index.partitions, max(index.partitions, index.buckets))
    bucketing = Bucketing("key", n_partitions)
    path = new_scratch_path(spark)
    docs_with_id = documents.filter(F.isnotnull("doc_id"))
    joined = join_texts(
        candidates.repartition(n_partitions, "key"), docs_with_id, "right"
    )
    # Spark optimizes this shuffle away unless it has broadcast the candidates or cast the ids.
    bucketing.write(joined.repartition(n_partitions, "key"), path)
    # An unbucketed read packs small files into one task, which shuffles a common passage only once.
    matched = spark.read.schema(joined.schema).parquet(path).filter(F.isnotnull("name"))
    texts = bucketing.read(spark, path, joined.schema)
    return matched, texts.select(
        F.col("key").alias("doc_id"), F.col("text").cast("string")
    )


def deduplicate_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    batches: int = 4,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes that occur in a document with a smaller id.

    Documents are added to a temporary index in `batches` id ranges. Returns the columns of
    `remove_spans`; `kept` is binary because a span may end inside a multi-byte character. The
    result is backed by a copy of the texts, which remains in the shared scratch directory.

    Matches are computed on the original input and never cross document boundaries. Null text is
    treated as empty, texts are never truncated, and duplicates within one document are kept. Rows
    with a null `doc_id` are excluded from matching and keep their full text. Rows that share an id
    count as one document: each is returned with the byte ranges found in any of them removed.
    Other columns are ignored, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    doc_id = F.col("doc_id")
    quantiles = [i / batches for i in range(batches)]
    total_bytes, start_ids = documents.agg(
        F.sum(F.octet_length("text")), F.percentile_approx(doc_id, quantiles)
    ).first()
    n_buckets = (total_bytes or 0) // bucket_bytes + 1
    predicates = [
        F.lit(True),
        *(doc_id >= start for start in (start_ids or [])[1:]),
        F.lit(False),
    ]
    # Delete the index, and then its candidates, to free disk space for the next step.
    with temporary_store(spark) as store_temp:
        with temporary_folder(spark) as index_path:
            index = SuffixIndex(spark, index_path, n_buckets, min_bytes)
            for gte_start, gte_end in pairwise(predicates):
                index.add(documents.filter(gte_start & ~gte_end))
            candidates = store_temp(index.ties())
        candidates, texts = _store_with_texts(candidates, documents, index)
    spans = store(find_repeated_spans(candidates, n_buckets, min_bytes))
    # Rows with a null id have no spans, and a shuffle would send them all to one task.
    null_id_rows = remove_spans(documents.filter(doc_id.isNull()), spans.limit(0))
    return remove_spans(texts, spans).unionByName(null_id_rows)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50+ bytes; return per-document stats and a hash of what is kept."""
    return deduplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
