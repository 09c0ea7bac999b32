"""Find benchmark passages in documents with an Aho-Corasick automaton.

The automaton matches whole words, each encoded as two characters, so its size is independent of
word length. Documents are scanned within their partitions, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rotorlake.llm.corpus import read_corpus, to_utf8_bytes
from rotorlake.llm.expressions import merged_ranges
from rotorlake.llm.storage import store
from rotorlake.operators.ordering import with_exclusive_cumsum

# Byte translation table: lower-cases A-Z and maps non-alphanumeric ASCII to a space.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

# A trie node's children are searched linearly, so limit the distinct first characters of codes.
_FAN_OUT = 64
_CODE_WIDTH = 2
_UNKNOWN_WORD_CODE = " " * _CODE_WIDTH

_HIT_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("first_word", "end_word", "start", "end")]
)
_SCAN_RESULT_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("hits", pa.list_(_HIT_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)


def _encode_word_id(word_id: int) -> str:
    high, low = divmod(word_id, _FAN_OUT)
    return chr(0x100 + low) + chr(0x200 + high)


def _build_automaton(
    items: Iterable[tuple[str | None, bytes]], ngram_size: int
) -> tuple:
    """Return the word codes, the automaton, and the word count and item ids of each n-gram."""
    codes, ids_by_ngram = {}, defaultdict(set)
    for item_id, text in items:
        words = text.translate(_NORMALISATION_TABLE).split()
        encoded = [
            codes.setdefault(word, _encode_word_id(len(codes))) for word in words
        ]
        for start in range(max(len(encoded) - ngram_size + 1, min(len(encoded), 1))):
            ids_by_ngram["".join(encoded[start : start + ngram_size])].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for ngram_id, key in enumerate(ids_by_ngram):
        automaton.add_word(key, ngram_id)
    automaton.make_automaton()
    ngrams = [
        (len(key) // _CODE_WIDTH, tuple(ids - {None}))
        for key, ids in ids_by_ngram.items()
    ]
    return codes, automaton if ngrams else None, ngrams


def _scan_text(
    text: bytes, codes: dict, automaton: ahocorasick.Automaton, ngrams: list
) -> dict:
    normalised = text.translate(_NORMALISATION_TABLE)
    encoded = "".join(map(codes.get, normalised.split(), repeat(_UNKNOWN_WORD_CODE)))
    matches = list(automaton.iter(encoded)) if ngrams else []
    hits = []
    if matches:
        # Normalisation preserves byte positions, so dropping UTF-8 continuation bytes gives
        # code point offsets into the original text.
        data = np.frombuffer(normalised, np.uint8)
        in_word = data[(data & 0xC0) != 0x80] != ord(" ")
        boundaries = np.flatnonzero(
            np.diff(in_word, prepend=False, append=False)
        ).tolist()
        for position, ngram_id in matches:
            last = position // _CODE_WIDTH
            first = last + 1 - ngrams[ngram_id][0]
            hits.append(
                (first, last + 1, boundaries[2 * first], boundaries[2 * last + 1])
            )
    item_ids = set().union(
        *(ngrams[ngram_id][1] for ngram_id in {i for _, i in matches})
    )
    return {
        "n_words": len(encoded) // _CODE_WIDTH,
        "hits": hits,
        "item_ids": list(item_ids),
    }


def _apply_scan_udf(spark: SparkSession, matcher: tuple) -> Column:
    matcher_bc = spark.sparkContext.broadcast(matcher)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_scan_text(text.as_py(), *matcher_bc.value) for text in texts],
            _SCAN_RESULT_TYPE,
        )

    return scan(to_utf8_bytes(F.make_valid_utf8("text")))


def _merge_hits(hits: Column) -> Column:
    def get_boundaries(word_field: str, offset_field: str) -> Column:
        return F.transform(
            hits, lambda hit: F.struct(hit[word_field].alias("at"), hit[offset_field])
        )

    return F.transform(
        merged_ranges(
            get_boundaries("first_word", "start"), get_boundaries("end_word", "end")
        ),
        lambda span: F.struct(
            span["first"].start.alias("start"),
            span["last"].end.alias("end"),
            (span["last"].at - span["first"].at).alias("n_words"),
        ),
    )


@dataclass(frozen=True)
class Benchmark:
    """Benchmark `items` with an `item_id` and text `columns`, such as a question and its answer.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Every
    n-gram of `window` words in an item's text is searched for; shorter texts must match in full.
    Null texts and texts with no words match nothing, and duplicate items count once. An item with
    a null id still matches but is omitted from `item_ids`.

    Each automaton is broadcast, so it is limited to `automaton_bytes` of text plus one item.
    Larger benchmarks are split across several automata, with one pass over the documents each.
    """

    items: DataFrame
    columns: Sequence[str] = ("text",)
    window: int = 10
    automaton_bytes: int = 1 << 20

    def _scanners(self) -> list[Column]:
        text = F.explode(
            F.array(*(to_utf8_bytes(F.make_valid_utf8(name)) for name in self.columns))
        )
        texts = self.items.select(
            F.col("item_id").cast("string"), text.alias("text")
        ).distinct()
        with_offsets = with_exclusive_cumsum(
            texts, ["item_id", "text"], F.length("text"), "before"
        )
        chunk_id = F.floor(F.col("before") / self.automaton_bytes)
        scanners = []
        for i in range((with_offsets.agg(F.max(chunk_id)).first()[0] or 0) + 1):
            items = (
                with_offsets.where(chunk_id == i).select("item_id", "text").collect()
            )
            scanners.append(
                _apply_scan_udf(
                    self.items.sparkSession, _build_automaton(items, self.window)
                )
            )
        return scanners

    def find_in(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_words`, the sorted matching `item_ids` and `passages` for each row.

        A passage is a maximal run of matched words, given as `start` and exclusive `end` code
        point offsets in the original text, and `n_words`. Null texts have no words, and long texts
        are not truncated. Duplicate rows and rows with a null id are preserved. Other columns are
        ignored. An empty benchmark matches nothing, and empty input returns an empty result.
        """
        scanners = self._scanners()
        scanned = documents.select("doc_id", "text", scanners[0].alias("found"))
        scanned = scanned.select("doc_id", "text", "found.*")
        for scanner in scanners[1:]:
            merged_cols = {
                name: F.concat(name, f"found.{name}") for name in ("hits", "item_ids")
            }
            scanned = (
                store(scanned)
                .withColumn("found", scanner)
                .withColumns(merged_cols)
                .drop("found")
            )
        return scanned.select(
            "doc_id",
            "n_words",
            F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
            _merge_hits(F.col("hits")).alias("passages"),
        )

    def decontaminate(self, documents: DataFrame) -> DataFrame:
        """Drop documents that contain any benchmark n-gram, preserving all columns."""
        first_filter, *other_filters = (
            F.size(scanner["hits"]) == 0 for scanner in self._scanners()
        )
        return reduce(
            lambda df, is_clean: store(df).where(is_clean),
            other_filters,
            documents.where(first_filter),
        )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words covered by benchmark 10-grams, and the matching items, per document."""
    benchmark = Benchmark(read_corpus(spark, data_dir, "benchmark"))
    n_hit = F.aggregate(
        "passages.n_words", F.lit(0).cast("bigint"), lambda total, n: total + n
    )
    return benchmark.find_in(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, words[i : i + 9] AS run
    FROM texts, range(1, greatest(len(words) - 8, 2)) AS starts(i)
    WHERE doc_id IS NULL AND len(words) > 0
), runs AS (
    SELECT doc_id, unnest(list_transform(words, lambda word, i: words[i : i + width - 1])) AS run,
           unnest(range(len(words))) AS first
    FROM texts, (SELECT DISTINCT len(run) AS width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + len(run))) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
