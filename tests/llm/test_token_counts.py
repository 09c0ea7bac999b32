"""Tests for token counting, using the tokenizers library as the reference."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, decoders, models, pre_tokenizers

from rotorlake.llm.corpus import tokenizer_file
from rotorlake.llm.token_counts import (
    TOKENIZER,
    TokenCounter,
    count_tokens,
    document_token_counts,
    get_single_token_strings,
)
from tests.llm.support import documents, random_text, read_dataset_rows
from tests.support import assert_same_rows, get_physical_plan, get_dataset_dir

EDGE_CASE_CHARS = [*" \n\t\r\x0b\x1c\x85\xa0\u180e \u200b\u3000'.1é日"]
EDGE_CASE_CHARS += ["'s", "the", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file(TOKENIZER))


def reference_token_counts(tokenizer, rows):
    for doc_id, text in rows:
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        yield doc_id, len((text or "").encode()), n_tokens, n_tokens > 512


def test_count_matches_tokenizer_for_arbitrary_text(tokenizer):
    counter = TokenCounter(tokenizer, get_single_token_strings(tokenizer))

    @settings(max_examples=1_500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.sampled_from(EDGE_CASE_CHARS) | st.text(max_size=3), max_size=20
        ).map("".join)
    )
    def assert_count_matches(text):
        assert counter.count(text) == len(
            tokenizer.encode(text, add_special_tokens=False)
        )

    assert_count_matches()


def test_single_token_strings_exclude_entries_unreachable_by_merges():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    bpe_tokenizer = Tokenizer(
        models.BPE(vocabulary, [("a", "b"), ("b", "c"), ("a", "bc")])
    )
    bpe_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    bpe_tokenizer.decoder = decoders.ByteLevel()
    single_token_strings = get_single_token_strings(bpe_tokenizer)
    assert single_token_strings == vocabulary.keys() - {"abc"}
    assert TokenCounter(bpe_tokenizer, single_token_strings).count("abc") == 2


def test_edge_cases_match_tokenizer_without_shuffle(spark, tokenizer):
    texts = [
        None,
        "",
        " ",
        " the" * 512,
        " the" * 513,
        "x" * 50_000,
        random_text(1, 60_000),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    counts_df = count_tokens(documents(spark, rows), tokenizer_file(TOKENIZER))
    assert_same_rows(counts_df, reference_token_counts(tokenizer, rows))
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(documents(spark, []), tokenizer_file(TOKENIZER)).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), tokenizer_file("word_bpe_49k.json"))


def test_supplied_documents_match_tokenizer(spark, tokenizer):
    data_dir = get_dataset_dir("sf0.01")
    rows = read_dataset_rows(data_dir, "documents", "doc_id", "text")
    assert_same_rows(
        document_token_counts(spark, data_dir), reference_token_counts(tokenizer, rows)
    )
