"""Test PII seed detection against reference regexes, and the matches added by bootstrapping.

All addresses, numbers and secrets in this file are synthetic test data.
"""

import random
import re
from hashlib import sha256

from rotorlake.llm.pii import (
    find_personal_data,
    personal_data_spans,
    redact_personal_data,
)
from rotorlake.llm.pii_mentions import extract_mentions
from tests.llm.support import (
    assert_no_python_udfs,
    documents,
    random_text,
    read_dataset_rows,
)
from tests.support import assert_same_rows, collect_records, get_dataset_dir


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans_by_id(rows):
    return {
        r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
        for r in rows
    }


def test_seeds_match_reference_regexes_on_fuzzed_and_long_texts(spark):
    fragments = [*"a.@+- (é😀\n19", "0255", "256", "1.2.3.4", "x@y.z"]
    fragments += ["4111 1111 1111 1111", "+1 202 555"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1_500)]
    texts += [None, "", "a@b.c_d@e.f", "é x@y.z " * 20_000]
    pathological_texts = [
        "a" * 300_000,
        "7" * 300_000,
        "a-" * 150_000,
        "x@" + "y." * 150_000 + "z",
    ]
    docs_df = documents(spark, enumerate(texts + pathological_texts))
    actual = spans_by_id(collect_records(find_personal_data(docs_df, rounds=1)))
    expected = [*map(base_spans, texts), [], [], [], [("email", 0, 300_003)]]
    assert [
        [s for s in actual[n] if s[0] in REFERENCE_DETECTORS]
        for n in range(len(actual))
    ] == expected
    assert_no_python_udfs(extract_mentions(docs_df))


def test_bootstrapping_discovers_values_and_patterns_iteratively(
    spark, nothing_fits_broadcast
):
    texts = [
        *(f"Please ring +1 202 555 01{n:02d} today" for n in range(100)),
        *(
            f"Please ring 0202-555-02{n:02d}. Pager: 0202-555-02{n:02d}"
            for n in range(12)
        ),
        *(f"see the part AB-10{n:02d}" for n in range(8)),
        *["see the part 10.0.0.1"] * 50,
        "Pager: ZX9-4471, not the part AB-2000",
    ]
    docs_df = documents(spark, enumerate(texts))
    last_id = len(texts) - 1
    initial_spans = spans_by_id(collect_records(find_personal_data(docs_df, rounds=1)))
    assert (
        initial_spans[100] == [("identifier", 12, 25), ("identifier", 34, 47)]
        and initial_spans[last_id] == []
    )
    final_spans = spans_by_id(collect_records(find_personal_data(docs_df)))
    assert final_spans[last_id] == [("identifier", 7, 15)] and final_spans[112] == []


def test_redaction_preserves_all_rows_and_columns(spark):
    clean_text = random_text(1, 50_000) + " in 2020"
    cases = [
        (1, "é😀 a@b.org, ü 10.0.0.1", "é😀 [EMAIL], ü [IP]"),
        (1, "x 10.0.0.1@b.org y", "x [EMAIL] y"),
        (None, "pay 4111-1111-1111-1111!", "pay [CARD]!"),
        (None, "pay 4111-1111-1111-1111!", "pay [CARD]!"),
        (2, 'API_KEY = "0123456789abcdef0123"', 'API_KEY = "[SECRET]"'),
        (3, clean_text, clean_text),
        (4, None, None),
        (5, "", ""),
    ]
    docs_df = documents(spark, [case[:2] for case in cases])
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [(doc_id, text, "extra", "extra") for doc_id, _, text in cases]
    assert_same_rows(redacted_df.select("doc_id", "text", "key", "spans"), expected)
    assert_no_python_udfs(redacted_df)


def test_empty_input(spark):
    assert find_personal_data(documents(spark, [])).count() == 0


def test_sample_dataset_matches_reference_detectors(spark):
    data_dir = get_dataset_dir("sf0.01")
    texts = dict(read_dataset_rows(data_dir, "documents", "doc_id", "text"))
    rows = collect_records(personal_data_spans(spark, data_dir))
    assert len(rows) == len(texts)
    for row in rows:
        spans = base_spans(texts[row["doc_id"]])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == sha256(",".join(span_strings).encode()).hexdigest()
        assert row["spans"].split(",")[: len(span_strings)] == span_strings
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_DETECTORS
        )
        assert (
            spans or not row["spans"] or re.search("[0-9]{4}|=", texts[row["doc_id"]])
        )
