"""Tests for substring deduplication and the suffix index, using a brute-force reference."""

import random
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import DataFrameWriter

from rotorlake.llm.storage import write
from rotorlake.llm.substring_dedup import (
    remove_spans,
    deduplicate_substrings,
    find_repeated_spans,
    suffix_array_dedup,
    join_texts,
)
from rotorlake.llm.suffix_index import SuffixIndex
from rotorlake.session import session_settings
from rotorlake.sources.journal import Journal
from rotorlake.sources.tables import create_local_df
from tests.llm.support import documents, random_text, read_dataset_rows
from tests.support import assert_same_rows, get_dataset_dir


def brute_force_dedup(rows, min_bytes=50):
    """Yield the expected (doc_id, n_bytes, spans, kept) per row by checking every byte window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for start in range(len(text) - min_bytes + 1):
            first_doc_ids.setdefault(text[start : start + min_bytes], doc_id)
    for doc_id, text in texts:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_ids[text[start : start + min_bytes]] < doc_id
            ):
                duplicate_mask[start : start + min_bytes] = b"\1" * min_bytes
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(text), spans, deduplicated


def make_overlapping_documents(seed, n_documents):
    """Build documents from substrings of a shared text, sized around the minimum match length."""
    rng = random.Random(seed)
    source_text = random_text(seed, 150, "abcé日")

    def sample_substring():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.choice([5, 20, 30, 35, 40, 120])]

    doc_ids = rng.sample(range(-1000, 1000), n_documents)
    return [
        (doc_id, "".join(sample_substring() for _ in range(rng.randint(1, 9))))
        for doc_id in doc_ids
    ]


@pytest.fixture
def shuffles(monkeypatch, nothing_fits_broadcast):
    """Capture the Exchange nodes in the physical plan of every DataFrame the test writes."""
    exchanges = []
    original_init = DataFrameWriter.__init__

    def collect_exchanges(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            exchanges.append(node)
        for i in range(node.children().size()):
            collect_exchanges(node.children().apply(i))

    def patched_init(writer, df):
        collect_exchanges(df._jdf.queryExecution().executedPlan())
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", patched_init)
    return exchanges


def get_exchange_input_files(exchange):
    """Yield the Parquet files scanned upstream of an exchange."""
    leaves = exchange.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName().startswith("Scan parquet"):
            yield from leaf.relation().inputFiles()


def assert_finds_all_repeats(spark, index, rows):
    corpus_df = documents(spark, rows)
    spans_df = find_repeated_spans(join_texts(index.ties(), corpus_df), index.buckets)
    assert_same_rows(remove_spans(corpus_df, spans_df), brute_force_dedup(rows))


def test_edge_cases_match_brute_force(spark):
    passage = random_text(1, 60)
    long_text = random_text(2, 60_000)
    rows = [
        *make_overlapping_documents(3, 150),
        (2000, None),
        (2001, ""),
        (None, passage),
        (2002, f"{passage} {passage}"),
        (2003, f"<{passage[10:59]}>"),
        (2004, f"[{passage[10:60]}]"),
        (2004, f"[{passage[10:60]}]"),
        (2005, passage[100:130]),
        (2006, passage[130:170]),
        (2007, "a" * 70_000),
        (2008, "b" + "a" * 50 + "\0" * 49),
        (2009, "\0" * 60),
        (2010, long_text),
        (2**62, long_text[:200_000] + "|" + long_text[200_000:]),
    ]
    result_df = deduplicate_substrings(
        documents(spark, rows), batches=3, bucket_bytes=100_000
    )
    assert_same_rows(result_df, brute_force_dedup(rows))


def test_removes_spans_from_all_rows_with_same_doc_id(spark):
    passage = random_text(1, 20)
    df = documents(spark, [(1, passage), (2, f"ab{passage}"), (2, "short")])
    result_df = deduplicate_substrings(df, batches=1).select("doc_id", "kept")
    assert_same_rows(result_df, [(1, passage.encode()), (2, b"ab"), (2, b"sh")])


def test_texts_are_shuffled_once(spark, shuffles):
    rows = make_overlapping_documents(8, 60)
    rows += [
        *rows[:5],
        (2000, random_text(9, 40)),
        (2001, None),
        (2001, ""),
        (None, None),
    ]
    rows += [(None, text) for _, text in rows[:20]]
    result_df = deduplicate_substrings(documents(spark, rows), batches=2)
    result_df.write.format("noop").mode("append").save()
    shuffled_columns = [set(exchange.schema().fieldNames()) for exchange in shuffles]
    assert (
        sum(
            names in ({"key", "text"}, {"doc_id", "text"}) for names in shuffled_columns
        )
        == 1
    )
    # The only other shuffle with a text column is the one for the passages.
    assert sum("text" in names for names in shuffled_columns) == 2
    assert_same_rows(result_df, brute_force_dedup(rows))


def test_preserves_int_id_type_and_invalid_utf8_bytes(spark):
    # The invalid UTF-8 is synthetic test data.
    passage = b"\xff" + random_text(1, 20).encode()
    df = create_local_df(
        spark, [(1, passage), (2, b"\xc3" + passage)], "doc_id int, text binary"
    )
    df = df.withColumn("text", df["text"].cast("string"))
    result_df = deduplicate_substrings(df, batches=1).select("doc_id", "kept")
    assert result_df.dtypes == [("doc_id", "int"), ("kept", "binary")]
    assert_same_rows(result_df, [(1, passage), (2, b"\xc3")])


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, []), batches=2).count() == 0


def test_reopened_index_merges_levels_and_splits_skewed_keys(spark, tmp_path):
    shared_line, min_bytes = random_text(4, 8), 21
    rows = [
        (doc_id, f"{text}{shared_line}{doc_id}")
        for doc_id, text in make_overlapping_documents(5, 600)
    ]
    level_sizes = []
    for batch_id in range(4):
        index = SuffixIndex(
            spark, str(tmp_path), buckets=5 + batch_id, min_bytes=min_bytes
        )
        index.add(documents(spark, rows[batch_id::4]))
        level_sizes.append(index.level_sizes)
    assert level_sizes == [[1], [2], [2, 1], [4]] and index.buckets == 5
    corpus_df = documents(spark, rows)
    spans_df = find_repeated_spans(
        join_texts(index.ties(), corpus_df), index.buckets, min_bytes, crowd=128
    )
    assert_same_rows(
        remove_spans(corpus_df, spans_df), brute_force_dedup(rows, min_bytes)
    )


def test_stored_levels_are_not_reshuffled(spark, tmp_path, shuffles):
    rows = make_overlapping_documents(6, 140)
    initial_tables = spark.catalog.listTables()
    # The seventh batch leaves two existing levels unmerged, and the eighth merges three levels.
    batches = [
        [(2000, None), (2001, ""), (None, rows[0][1])],
        rows[:40],
        [],
        rows[30:60],
    ]
    batches += [rows[start : start + 20] for start in range(60, 140, 20)]
    for batch_id, batch in enumerate(batches):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(3 + batch_id)}
        ):
            index = SuffixIndex(spark, str(tmp_path / "an index"), buckets=7)
            index.add(documents(spark, batch))
    assert index.level_sizes == [8] and spark.catalog.listTables() == initial_tables
    assert shuffles and not [
        path for exchange in shuffles for path in get_exchange_input_files(exchange)
    ]
    assert_finds_all_repeats(spark, index, [row for batch in batches for row in batch])


def test_large_index_scales_partitions_with_bucket_count(spark, tmp_path):
    small_index_partitions, large_index_partitions = (
        SuffixIndex(spark, str(tmp_path), n).partitions for n in (16_000, 160_000)
    )
    assert large_index_partitions == 10 * small_index_partitions


def test_index_with_unbucketed_level_can_be_extended(spark, tmp_path):
    rows = make_overlapping_documents(7, 120)
    source_dir = f"{tmp_path}/model"
    index_dir = f"{tmp_path}/plain"
    SuffixIndex(spark, source_dir, buckets=5).add(documents(spark, rows[:60]))
    ((level_path, _),) = Journal(spark, f"{source_dir}/_batches").latest()["levels"]
    write(
        spark.read.parquet(level_path).drop("level_key"), f"{index_dir}/level", "kind"
    )
    record = {"buckets": 5, "min_bytes": 50, "levels": [(f"{index_dir}/level", 2)]}
    Journal(spark, f"{index_dir}/_batches").append(record)
    for batch in (rows[60:90], rows[90:]):
        index = SuffixIndex(spark, index_dir, buckets=5)
        index.add(documents(spark, batch))
    assert index.level_sizes == [4]
    assert_finds_all_repeats(spark, index, rows)


def test_supplied_documents_match_brute_force(spark):
    data_dir = get_dataset_dir("sf0.01")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduplicated in brute_force_dedup(
            read_dataset_rows(data_dir, "documents", "doc_id", "text")
        )
    ]
    assert_same_rows(suffix_array_dedup(spark, data_dir), expected)
