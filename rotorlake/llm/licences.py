"""Detect licences by sentence matching (German, Manabe and Inoue, 2010).

Each text is reduced to a sequence of known sentence IDs, which ordered rules then rewrite into
licence names. The whole scan is a single projection and needs no shuffle.
"""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.llm import licence_rules as known
from rotorlake.llm.corpus import null_to_empty, read_corpus
from rotorlake.llm.expressions import let

# Split at terminal punctuation, at a line with no words, and before a clause list or SPDX tag.
_SENTENCE_END = (
    r"(?<!\bv)[.!?](?=\s)|\n[^a-z0-9\n]*\n|(?<=\bmet):|(?=spdx-license-identifier)"
)

# Licence notices often start with a copyright line and "all rights reserved". Consume these with
# the licence, since they add no restrictions in that position.
_NOTICE_PREFIX = "(?:<copyright>(?:<reservation>)?)?"


def _has_keyword(lower: Column) -> Column:
    return reduce(or_, [lower.contains(keyword) for keyword in known.KEYWORDS])


def _normalise_sentence(sentence: Column) -> Column:
    without_dots = F.regexp_replace(sentence, r"(?<![0-9])\.|\.(?![0-9])", " ")
    cleaned = F.regexp_replace(without_dots, "[^a-z0-9.+]+", " ")
    return F.trim(F.replace(cleaned, F.lit("licenc"), F.lit("licens")))


def _first_match(sentence: Column, patterns: Iterable[tuple[str, str]]) -> Column:
    matches = [
        F.when(sentence.rlike(rf"\b(?:{regex})(?!\w)"), name)
        for name, regex in patterns
    ]
    return F.coalesce(*matches)


def _classify_sentence(sentence: Column) -> Column:
    """Return the ID of a normalised sentence, or null. Denials take precedence over grants."""
    denial, *other_patterns = known.SENTENCE_PATTERNS
    grant_patterns = [
        (f"under_{licence.name}", f"{known.GRANT_PATTERN} (?:{licence.called})")
        for licence in known.LICENCES
    ]
    grant_id = F.when(
        sentence.rlike(known.GRANT_PATTERN), _first_match(sentence, grant_patterns)
    )
    return F.coalesce(
        _first_match(sentence, [denial]),
        grant_id,
        _first_match(sentence, other_patterns),
    )


def extract_licence_sentences(text: Column | str) -> Column:
    """Return the IDs of the known licence sentences in `text`, in order of appearance."""

    def extract_ids(lower: Column) -> Column:
        candidates = F.filter(F.split(lower, _SENTENCE_END), _has_keyword)
        sentence_ids = F.array_compact(
            F.transform(
                candidates,
                lambda sentence: let(_normalise_sentence(sentence), _classify_sentence),
            )
        )
        return F.when(_has_keyword(lower), sentence_ids).otherwise(
            F.array().cast("array<string>")
        )

    return let(F.lower(null_to_empty(text)), extract_ids)


def _sequence_pattern(rule: known.Rule) -> str:
    tokens = [token.partition("?") for token in rule.sequence.split()]
    return _NOTICE_PREFIX + "".join(
        f"(?:<{re.escape(name)}>){quantifier}" for name, quantifier, _ in tokens
    )


def match_licences(sentences: Column) -> Column:
    """Apply the rules to an array of sentence IDs and return the distinct licences, sorted."""
    sequence = F.array_join(
        F.transform(sentences, lambda name: F.format_string("<%s>", name)), ""
    )
    for rule in known.RULES:
        sequence = F.regexp_replace(
            sequence, _sequence_pattern(rule), f"[{rule.licence}]"
        )
    licences = F.regexp_extract_all(sequence, F.lit(r"\[(.+?)]"))
    return F.when(
        F.size(sentences) > 0, F.sort_array(F.array_distinct(licences))
    ).otherwise(sentences)


def _strictest_category(licences: Column) -> Column:
    matches = []
    for category in reversed(known.CATEGORIES):
        licence_names = [
            name
            for name, licence_category in known.CATEGORY_BY_LICENCE.items()
            if licence_category == category
        ]
        matches.append(
            F.when(F.arrays_overlap(licences, F.lit(licence_names)), category)
        )
    return F.coalesce(*matches, F.lit("none"))


def scan_licences(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, `licences`, their strictest `category` and the matched `sentences` per row.

    Null, empty and licence-free texts get empty arrays and the category `none`. A grant that
    matches no specific licence rule is reported as `Unrecognised`. If a sentence names several
    licences, only the one directly after the grant phrase counts. Texts are never truncated. All
    rows are preserved, including duplicates and rows with a null ID. Other columns are ignored,
    and empty input produces empty output.
    """
    scanned = documents.select(
        "doc_id", extract_licence_sentences("text").alias("sentences")
    )
    scanned = scanned.withColumn("licences", match_licences(F.col("sentences")))
    category = _strictest_category(F.col("licences")).alias("category")
    return scanned.select("doc_id", "licences", category, "sentences")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the corpus, returning licences and sentence IDs as comma-separated strings."""
    formatted_columns = {
        name: F.array_join(name, ",") for name in ("licences", "sentences")
    }
    return scan_licences(read_corpus(spark, data_dir)).withColumns(formatted_columns)
