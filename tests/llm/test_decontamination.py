"""Test the decontamination automaton against brute-force n-gram matching."""

import random
import re
from itertools import groupby

import pytest

from rotorlake.llm.decontamination import (
    CONTAMINATION_SQL,
    Benchmark,
    benchmark_contamination,
)
from rotorlake.sources.tables import create_local_df
from tests.llm.support import (
    assert_matches_corpus_sql,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, get_dataset_dir

WORD_PATTERN = re.compile("[A-Za-z0-9\x80-\U0010ffff]+")


def words(text):
    return [word.encode().lower() for word in WORD_PATTERN.findall(text or "")]


def brute_force_contamination(rows, items, ngram_size):
    ngrams = [
        (item_id, item_words[start : start + ngram_size])
        for item_id, *texts in items
        for item_words in filter(None, map(words, texts))
        for start in range(max(len(item_words) - ngram_size + 1, 1))
    ]
    for doc_id, text in rows:
        doc_words, word_matches = words(text), list(WORD_PATTERN.finditer(text or ""))
        hit_positions, item_ids = set(), set()
        for item_id, ngram in ngrams:
            for start in (n for n, word in enumerate(doc_words) if word == ngram[0]):
                if doc_words[start : start + len(ngram)] == ngram:
                    hit_positions.update(range(start, start + len(ngram)))
                    item_ids.add(item_id)
        runs = [
            list(run)
            for is_hit, run in groupby(
                range(len(doc_words)), hit_positions.__contains__
            )
            if is_hit
        ]
        passages = [
            {
                "start": word_matches[run[0]].start(),
                "end": word_matches[run[-1]].end(),
                "n_words": len(run),
            }
            for run in runs
        ]
        yield doc_id, len(doc_words), sorted(map(str, item_ids - {None})), passages


def make_benchmark(spark, items, **kwargs):
    items_df = create_local_df(
        spark, items, "item_id bigint, question string, answer string"
    )
    return Benchmark(with_clashing_columns(items_df), ["question", "answer"], **kwargs)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 120])
def test_edge_cases_with_single_and_multiple_automata(spark, automaton_bytes):
    rng = random.Random(0)

    def generate_text(n_words):
        separators = rng.choices([" ", "_", ",\n", "\0"], k=n_words)
        return "".join(
            rng.choice(["a", "A", "aa", "É", "é😀", "7"]) + sep for sep in separators
        )

    items = [(item_id, generate_text(9), generate_text(3)) for item_id in range(6, 13)]
    items += [items[0], (20, items[1][1], None), (21, "", "?!"), (None, "no id", None)]
    rows = [(doc_id, generate_text(60)) for doc_id in range(100)]
    rows += [
        (None, "No-ID"),
        (None, "No-ID"),
        (100, None),
        (101, ""),
        (102, "piano idea"),
    ]
    rows += [(103, f"{random_text(1, 50_000)} {items[2][1]}")]
    benchmark = make_benchmark(spark, items, window=4, automaton_bytes=automaton_bytes)
    docs_df = documents(spark, rows)
    expected = list(brute_force_contamination(rows, items, 4))
    assert_same_rows(benchmark.find_in(docs_df), expected)
    clean_df = benchmark.decontaminate(docs_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id"), [row[:1] for row in expected if not row[3]]
    )


def test_empty_benchmark_and_empty_corpus(spark):
    assert_same_rows(
        make_benchmark(spark, []).find_in(documents(spark, [(1, "a b")])),
        [(1, 2, [], [])],
    )
    assert (
        make_benchmark(spark, [(1, "a", "b")]).find_in(documents(spark, [])).count()
        == 0
    )


def test_sample_dataset_matches_sql_without_shuffle(spark):
    data_dir = get_dataset_dir("sf0.01")
    result_df = benchmark_contamination(spark, data_dir)
    assert_matches_corpus_sql(result_df, CONTAMINATION_SQL, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
