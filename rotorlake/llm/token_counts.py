"""Exact token counts for a byte-level BPE tokenizer, with a fast path for single-token strings.

A vocabulary string does not always encode to one token, since the merge order may split it
differently. Each vocabulary string is therefore first encoded on its own. Pre-tokens in the
verified set then count as one token by lookup, and only the rest go through BPE merges.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rotorlake.llm.corpus import (
    null_to_empty,
    read_corpus,
    tokenizer_file,
    to_utf8_bytes,
)

TOKENIZER = "byte_bpe_50k.json"

# The characters with Unicode's White_Space property.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Pre-tokens never cross from non-whitespace into whitespace, so chunks can be counted separately.
_CHUNK = re.compile(f"[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+")

_MAX_CACHED_CHUNKS = 500_000
_MAX_CACHED_CHUNK_LENGTH = 32


def get_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly their own token id."""
    token_ids = range(tokenizer.get_vocab_size())
    vocab = {tokenizer.decode([token_id]): token_id for token_id in token_ids}
    return frozenset(
        string
        for string, token_id in vocab.items()
        if tokenizer.encode(string, add_special_tokens=False).ids == [token_id]
    )


def _check_supported(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_supported = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in added_tokens
        )
    )
    if not is_supported:
        raise ValueError(
            "the shortcut needs a byte-level tokenizer that leaves text as it is"
        )


class TokenCounter(dict):
    """A token counter with a bounded cache of counts for short chunks."""

    def __init__(self, tokenizer: Tokenizer, single_tokens: frozenset[str]) -> None:
        self._whole = single_tokens
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        longest_first = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self._special = re.compile("|".join(longest_first) or "(?!)")

    def __missing__(self, chunk: str) -> int:
        n_tokens = 0
        for pre_token, (start, end) in self._pre_tokenize(chunk):
            n_tokens += (
                1 if chunk[start:end] in self._whole else len(self._merge(pre_token))
            )
        if len(self) >= _MAX_CACHED_CHUNKS:
            self.clear()
        if len(chunk) <= _MAX_CACHED_CHUNK_LENGTH:
            self[chunk] = n_tokens
        return n_tokens

    def count(self, text: str) -> int:
        """Count the tokens in `text`, treating each special token string as one token."""
        parts = self._special.split(text)
        n_regular = sum(
            sum(map(self.__getitem__, _CHUNK.findall(part))) for part in parts
        )
        return n_regular + len(parts) - 1


def token_count(
    spark: SparkSession, tokenizer_path: str, text: Column | str = "text"
) -> Column:
    """Return a token count column, without adding special tokens, truncating or padding."""
    config_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _check_supported(json.loads(config_json))
    single_tokens = get_single_token_strings(Tokenizer.from_str(config_json))
    tokenizer_broadcast = spark.sparkContext.broadcast((config_json, single_tokens))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        config_json, single_token_strings = tokenizer_broadcast.value
        counter = TokenCounter(Tokenizer.from_str(config_json), single_token_strings)
        for texts in batches:
            decoded = (text.as_py().decode(errors="replace") for text in texts)
            yield pa.array(map(counter.count, decoded), pa.int64())

    return count(to_utf8_bytes(text))


def count_tokens(
    documents: DataFrame, tokenizer_path: str, max_tokens: int = 512
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `over_limit` for every row, without a shuffle.

    Null text is treated as empty, long texts are not truncated, and exactly `max_tokens` tokens is
    within the limit. Duplicate rows and rows with a null id are preserved. Other columns are
    ignored, and empty input gives an empty result.
    """
    counts = documents.select(
        "doc_id",
        F.octet_length(null_to_empty()).cast("bigint").alias("n_bytes"),
        token_count(documents.sparkSession, tokenizer_path).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    return count_tokens(read_corpus(spark, data_dir), tokenizer_file(TOKENIZER))
