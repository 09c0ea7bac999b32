"""Extract seeds (PII identifiable by format alone) and candidate tokens that might be PII.

The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear and
prevent stack overflows on long runs of letters or digits.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rotorlake.llm.corpus import row_key
from rotorlake.llm.expressions import let

CANDIDATE_KIND = "identifier"

_CONTEXT_CHARACTERS = 60


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.substring(reversed_digits, position, 1).cast("int") * (
                2 - position % 2
            )
            return acc + F.when(digit > 9, digit - 9).otherwise(digit)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(reversed_digits)), F.lit(0), add_digit
        )
        return F.when(F.length(reversed_digits).between(13, 19), checksum % 10 == 0)

    return let(F.reverse(_extract_digits(value)), passes_luhn)


class Detector(NamedTuple):
    """A detector for one kind of mention, with a regex and a validator.

    `clue` is a character class that occurs in every valid match and serves as a prefilter.
    """

    kind: str
    clue: str
    pattern: str
    is_valid: Callable[[Column], Column]


DETECTORS = (
    Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    Detector(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: ~value.rlike("[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9]"),
    ),
    Detector("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    Detector(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    Detector(
        "secret",
        "[0-9]",
        r"""(?<![\w/+-])(?=[\w/+-]{16})"""
        r"""(?<=(?i:token|secret|password|api[_-]?key)["']? ?[=:] ?["']?)[\w/+-]++""",
        lambda value: value.rlike("[0-9]"),
    ),
    Detector(
        CANDIDATE_KIND,
        "[0-9]",
        r"(?<![A-Za-z0-9])(?<![A-Za-z][_-])(?:[A-Za-z]++[_-]?)*+[0-9]"
        r"(?:[._/-]?[A-Za-z0-9]++|(?<=[0-9]) [0-9]++)*+",
        lambda value: F.length(value).between(6, 128),
    ),
)

KINDS = [detector.kind for detector in DETECTORS]


def _find_matches(detector: Detector, text: Column) -> Column:
    """Return a detector's leftmost matches, with end offsets relative to the previous match's end."""

    def build_matches(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                F.lit(detector.kind).alias("kind"),
                index.alias("nth"),
                value.alias("value"),
                (F.length(gaps[index]) + F.length(value)).alias("characters"),
                (F.octet_length(gaps[index]) + F.length(value)).alias("bytes"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            ),
        )

    def with_offsets(values: Column) -> Column:
        matches = let(
            F.split(text, detector.pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, matches)

    return let(F.regexp_extract_all(text, F.lit(detector.pattern), 0), with_offsets)


def _find_all_matches(text: Column) -> Column:
    def concat_non_null(arrays: list[Column]) -> Column:
        return F.flatten(F.array_compact(F.array(*arrays)))

    def run_detectors(prefilter: str) -> Column:
        matches = [
            _find_matches(detector, text)
            for detector in DETECTORS
            if detector.clue == prefilter
        ]
        return F.when(text.rlike(prefilter), concat_non_null(matches))

    return concat_non_null(
        [
            run_detectors(prefilter)
            for prefilter in sorted({detector.clue for detector in DETECTORS})
        ]
    )


def extract_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per seed and per candidate that does not overlap a seed.

    Columns: the document `key`, `kind`, `value`, `start` and `end` in code points, `byte_end`, and
    `context` (the two words preceding the mention, lower-cased).
    """
    matches = let(F.make_valid_utf8("text"), _find_all_matches)
    keyed_matches = let(
        row_key(),
        lambda key: F.transform(matches, lambda match: match.withField("key", key)),
    )
    kind_window = Window.partitionBy("key", "kind").orderBy("nth")
    value = F.col("value")
    is_seed = F.col("kind") != CANDIDATE_KIND
    preceding_words = F.trim(F.regexp_replace(F.lower("before"), r"\P{L}+", " "))
    mentions = (
        documents.select(F.inline(keyed_matches))
        .distinct()
        .repartition("key")
        .select(
            "key",
            "kind",
            "value",
            F.substring_index(preceding_words, " ", -2).alias("context"),
            F.sum("characters").over(kind_window).alias("end"),
            F.sum("bytes").over(kind_window).alias("byte_end"),
        )
    )
    is_valid = F.coalesce(
        *[F.when(F.col("kind") == d.kind, d.is_valid(value)) for d in DETECTORS]
    )
    valid_mentions = mentions.filter(is_valid).withColumn(
        "start", F.col("end") - F.length(value)
    )

    doc_window = Window.partitionBy("key")
    prev_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (prev_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    flagged = valid_mentions.withColumn("clear", ~overlaps_seed.eqNullSafe(True))
    return flagged.filter(is_seed | F.col("clear")).drop("clear")
