"""Test the lattice against brute-force segmentation, and the classifier on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from rotorlake.llm.corpus import tokenizer_file
from rotorlake.llm.language_id import (
    VOCABULARY,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    language_predictions,
)
from rotorlake.llm.lattice import Lattice, PieceTrie
from tests.llm.support import documents, random_text, read_dataset_rows
from tests.support import assert_same_rows, collect_records, get_dataset_dir

PIECES = [bytes([byte]) for byte in range(256)] + [
    b" a",
    b"ab",
    b"aba",
    b"bab",
    b"aa",
    b"abcab",
]
ALPHABETS = {"aa": "abcdefg", "bb": "hijklmn", "cc": "opqrsté"}


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def test_lattice_sums_over_all_segmentations():
    words = [b" ababab", b"", b"a", b"babcabxaaaa", b"ab", b"abca", "é".encode()]
    rng = np.random.default_rng(0)
    log_p = np.log(rng.random((len(PIECES), 2)))
    weights = rng.integers(1, 9, len(words))
    lattice = Lattice(PieceTrie(PIECES), pa.array(words))
    log_likelihoods = []
    counts = np.zeros(len(PIECES))
    for word, weight in zip(words, weights, strict=True):
        paths = list(enumerate_segmentations(word))
        path_probs = np.array([np.exp(log_p[path].sum(axis=0)) for path in paths])
        log_likelihoods.append(np.log(path_probs.sum(axis=0)))
        for path, posterior in zip(
            paths, path_probs[:, 0] / path_probs[:, 0].sum(), strict=True
        ):
            np.add.at(counts, path, weight * posterior)
    np.testing.assert_allclose(lattice.log_likelihoods(log_p).T, log_likelihoods)
    np.testing.assert_allclose(lattice.expected_counts(log_p[:, 0], weights), counts)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 30, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 20)
    ]
    edge_cases = [
        (None, None, "dd"),
        (70, "123", "ee"),
        (71, random_text(1, 9, "xyz"), None),
        rows[0],
    ]
    train_df = documents(spark, rows + edge_cases)
    return fit_language_model(
        train_df, tokenizer_file(VOCABULARY), documents_per_language=8
    )


def test_identifies_languages_for_edge_cases(spark, model):
    assert model.languages == ["aa", "bb", "cc"]
    np.testing.assert_allclose(np.exp(model.log_p).sum(axis=0), 1)
    cases = [
        (None, "und", 0.0),
        ("", "und", 0.0),
        ("12 %%% \n", "und", 0.0),
        (random_text(90, 20, "OPQRSTÉ").replace(" ", "!!! "), "cc", 1.0),
        (
            random_text(91, 2_000, "abcdefg")
            + " "
            + random_text(92, 50_000, "hijklmn"),
            "bb",
            1.0,
        ),
        ("abc" * 10_000, "aa", 1.0),
        ("abc" * 10_000, "aa", 1.0),
    ]
    docs_df = documents(spark, [(None, text, "misleading") for text, _, _ in cases])
    assert_same_rows(
        identify_languages(docs_df, model), [(None, *case[1:]) for case in cases]
    )
    assert identify_languages(documents(spark, []), model).count() == 0


def test_filters_out_text_in_unknown_language(spark, model):
    docs_df = documents(
        spark, [(1, random_text(1, 9, "abcdefg")), (2, "на по"), (3, None)]
    )
    assert_same_rows(
        filter_by_language_score(docs_df, model), docs_df.filter("doc_id = 1")
    )


def test_breaks_language_ties_alphabetically(spark):
    docs_df = documents(spark, [(1, "same words", "zz"), (2, "same words", "yy")])
    tied_model = fit_language_model(docs_df, tokenizer_file(VOCABULARY), rounds=1)
    assert_same_rows(
        identify_languages(docs_df, tied_model), [(1, "yy", 0.5), (2, "yy", 0.5)]
    )


def test_model_fitted_without_labels_predicts_undetermined(spark):
    docs_df = documents(spark, [(1, "some words"), (2, "42")])
    empty_model = fit_language_model(docs_df, tokenizer_file(VOCABULARY))
    assert_same_rows(
        identify_languages(docs_df, empty_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert_same_rows(
        filter_by_language_score(docs_df, empty_model).select("doc_id"), [(1,)]
    )


def test_sample_dataset_held_out_accuracy(spark):
    data_dir = get_dataset_dir("sf0.01")
    labels = dict(read_dataset_rows(data_dir, "documents", "doc_id", "lang"))
    rows = collect_records(language_predictions(spark, data_dir))
    held_out = {row["doc_id"]: row["lang_pred"] for row in rows if row["held_out"]}
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert held_out.keys() == {
        n for n in labels if zlib.crc32(str(n).encode()) % 4 == 2
    }
    assert (
        np.mean([lang == labels[doc_id] for doc_id, lang in held_out.items()]) >= 0.98
    )
