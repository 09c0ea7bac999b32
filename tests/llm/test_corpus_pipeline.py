"""Test the pipeline on a corpus with a case for each stage. The email address is fictitious."""

import pytest

import corpus_pipeline
from rotorlake.llm.storage import store
from rotorlake.sources.tables import create_local_df
from tests.llm.support import documents, random_text
from tests.support import collect_records

BENCHMARK_ITEM = random_text(100, 20)


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_local_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [(n, random_text(n, 100), "aa", f"source{n % 2}") for n in range(6)]
    clean_rows += [
        (n, random_text(n, 100, "qrstuvwxyz"), "bb", None) for n in range(6, 10)
    ]
    clean_rows += [
        (10, random_text(10, 40_000), None, "source0"),
        (None, random_text(11, 50), None, None),
    ]
    dirty_rows = [
        (20, None, None, None),
        (21, "", "aa", "source0"),
        (22, "12345 !!!", "aa", "source0"),
        (30, clean_rows[0][1], "aa", "source1"),
        (31, clean_rows[1][1] + " added", "aa", "source1"),
        clean_rows[2],
        (40, f"{random_text(40, 50)} {BENCHMARK_ITEM.upper()}", "aa", "source0"),
        (50, f"{random_text(50, 50)} someone@example.org", "aa", "source1"),
    ]
    data_dir = write_corpus(spark, tmp_path, clean_rows + dirty_rows)
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, data_dir))
        assert docs_df.columns == columns
        ids_by_stage[name] = sorted(
            -1 if row["doc_id"] is None else row["doc_id"]
            for row in collect_records(docs_df)
        )
    assert ids_by_stage == {
        "language_id": sorted([*range(-1, 11), 2, 30, 31, 40, 50]),
        "jaccard_join": [*range(-1, 11), 40, 50],
        "decontamination": [*range(-1, 11), 50],
        "pii": [*range(-1, 11), 50],
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_records(docs_df.filter("n_chars = length(text)"))
    }
    assert texts == {row[0]: row[1] for row in clean_rows} | {
        50: f"{random_text(50, 50)} [EMAIL]"
    }

    blocks = collect_records(corpus_pipeline.mix(spark, docs_df, data_dir))
    n_words = sum(len(text.split()) for text in texts.values())
    assert sum(block["n_words"] for block in blocks) == pytest.approx(
        1.5 * n_words, abs=3
    )
    assert {doc_id for block in blocks for doc_id in block["doc_ids"]} == texts.keys()


def test_empty_corpus_produces_no_blocks(spark, tmp_path):
    blocks_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))
    assert blocks_df.columns == [
        "shard",
        "slot",
        "source",
        "doc_ids",
        "n_words",
        "text",
    ]
    assert blocks_df.count() == 0
