"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
import time
from hashlib import sha256
from itertools import cycle

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mulewatch.llm import queries
from mulewatch.llm.deobfuscation import RULES, normalise
from mulewatch.llm.personal_data import (
    find_personal_data,
    findings,
    mask_personal_data,
    mask_text,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sort_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_FRAGMENTS = [
    *"a@._-+( )é",
    "@b.c",
    "1.2",
    "0255.",
    "256",
    "4111 1111",
    "1111-1111",
    "+49 30",
]
PII_FRAGMENTS += [" at ", " dot ", "[at]", "two "]
PII_FRAGMENTS += [
    "&#64;",
    "&#1;",
    "%2E",
    "1O",
    "un deux",
    " arroba ",
    " punto ",
    "a b @ c . d e",
]
OBFUSCATION_TOKENS = [
    " dash ",
    "(plus)",
    "PLUS",
    "{ AT }",
    "<@>",
    " @ ",
    "-at-",
    "_DOT_",
    "( . )",
    "FÜNF-null",
    "l0",
]
ADVERSARIAL_FRAGMENTS = [
    *"a10 @(éO",
    "a@",
    " @b.c",
    "+1(",
    "1.",
    "one ",
    " at a",
    "a dot ",
]
ADVERSARIAL_FRAGMENTS += [
    "&#1",
    "%40",
    "a " * 999 + "@ ",
    "un ",
    "a punto " * 999 + "arroba",
    "a arroba ",
]

OBFUSCATED_CASES = [
    ("email", "kim [at] example (dot) org", "kim@example.org"),
    ("email", "kim dot lee at mail dot example dot org", "kim.lee@mail.example.org"),
    ("email", "kim AT example.org", "kim@example.org"),
    ("email", "kim_at_example_dot_org", "kim@example.org"),
    ("email", "ｋｉｍ＠ехаmрlе．оrg", "kim@example.org"),
    ("email", "kim\u200b@\u200b\u200dexample\u00ad.org", "kim@example.org"),
    ("ip", "192[.]0[.]2[.]17", "192.0.2.17"),
    ("ip", "one nine two dot zero dot two dot One-Seven", "192.0.2.17"),
    ("card", "４１１１ ①①①①–𝟏𝟏𝟏𝟏 double one double one", "4111 1111-1111 1111"),
    (
        "phone",
        "plus one two oh two triple five dash zero one, four two",
        "+1202555-0142",
    ),
    ("phone", "+١ ٢٠٢ ٥٥٥ ٠١٤٢", "+1 202 555 0142"),
    ("email", "&#107;im&#x40;ex&shy;ample&period;org", "kim@example.org"),
    ("email", "kim%40example%2Eorg", "kim@example.org"),
    ("email", "k i m . l e e @ e x a m p l e . o r g", "kim.lee@example.org"),
    (
        "email",
        "kim punto lee arroba mail punto example punto org",
        "kim.lee@mail.example.org",
    ),
    ("email", "kim [arobase] example (point) org", "kim@example.org"),
    ("email", "kim Klammeraffe example.org", "kim@example.org"),
    ("ip", "eins neun zwei Punkt null Punkt zwei Punkt FÜNF", "192.0.2.5"),
    ("card", "4lll 1I11 1111 111l", "4111 1111 1111 1111"),
    (
        "phone",
        "plus un deux zéro deux, cinq cinq cinq, zéro un six deux",
        "+12025550162",
    ),
    ("phone", "+uno dos cero dos 555 cero uno cuatro dos", "+1202 555 0142"),
    ("phone", "%2B1 2O2 555 O142", "+1 202 555 0142"),
]


def is_valid(kind, text):
    digits = [int(digit) for digit in reversed(text) if digit.isdigit()]
    luhn = sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def reference_pii_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = (
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    )
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=1_500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=16).map("".join))
def test_unobfuscated_findings_match_regex_reference(text):
    assert [
        finding[:3] for finding in findings(text) if not finding.disguised
    ] == reference_pii_spans(text)


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*PII_FRAGMENTS, "\u200b", "double six", "plus ", *OBFUSCATION_TOKENS]
        ),
        max_size=12,
    ).map("".join)
)
def test_source_spans_match_per_character_reference(source):
    text, source_spans = source, [(i, i + 1) for i in range(len(source))]
    for rule in RULES:
        for match in reversed(list(rule.pattern.finditer(text))):
            (start, end), replacement = match.span(), rule.replacement(match)
            source_spans[start:end] = [
                (source_spans[start][0], source_spans[end - 1][1])
            ] * len(replacement)
            text = text[:start] + replacement + text[end:]
    normalised = normalise(source)
    assert (
        normalised.text == text
        and [normalised.source_span(i, i + 1) for i in range(len(text))] == source_spans
    )


@pytest.mark.parametrize("kind, disguise, value", OBFUSCATED_CASES)
def test_obfuscated_pii_maps_to_source_span(kind, disguise, value):
    prefix = "🙂 Two\u200b notes [at] noon: "
    suffix = "; see you."
    assert findings(prefix + disguise + suffix) == [
        (kind, len(prefix), len(prefix + disguise), value, True)
    ]
    assert mask_text(prefix + disguise + suffix) == f"{prefix}[{kind.upper()}]{suffix}"


def test_no_false_positives_in_ordinary_prose():
    text = "Look at example.org at one. Someone put a dot on version 1.2.3, plus two or three; вот и всё at 999.1.1.1."
    text += " Un point de plus, deux point zéro. Una arroba de vino a punto de caer. Gib acht, Punkt acht: 100%40 &#0;."
    assert findings(text) == [] and mask_text(text) == text


def test_masking_preserves_common_words_after_pii():
    assert (
        mask_text("+1 202 555 0142 un jour, kim@example.org point final")
        == "[PHONE] un jour, [EMAIL] point final"
    )


def test_detects_obfuscated_pii_injected_into_corpus(spark, small_dir):
    texts = [
        row.text or ""
        for row in queries.read_table(spark, small_dir, "documents").collect()
    ]
    injections = list(zip(texts, texts[1:], cycle(OBFUSCATED_CASES)))
    rows = [
        (doc_id, f"{prefix}: {case[1]}; {suffix}")
        for doc_id, (prefix, suffix, case) in enumerate(injections)
    ]
    findings_by_doc = dict(find_personal_data(documents(spark, rows)).collect())
    for doc_id, (prefix, _, (kind, obfuscated, value)) in enumerate(injections):
        assert (
            kind,
            len(prefix) + 2,
            len(prefix) + 2 + len(obfuscated),
            value,
            True,
        ) in findings_by_doc[doc_id]


def test_partially_obfuscated_email_also_reports_plain_match():
    assert [finding[1:] for finding in findings("kim dot lee@example.org")] == [
        (0, 23, "kim.lee@example.org", True),
        (8, 23, "lee@example.org", False),
    ]


@pytest.mark.parametrize("unit", ADVERSARIAL_FRAGMENTS)
def test_adversarial_input_takes_linear_time(unit):
    start_time = time.process_time()
    findings(unit * (400_000 // len(unit)) + ".1.1.1 at dot one plus dash")
    assert time.process_time() - start_time < 10


def test_handles_edge_cases_and_empty_input(spark, no_docs):
    pii_rows = [
        (40, "é kim@example.org"),
        (40, "é kim@example.org"),
        (None, "x " * 50_000 + "10 dot 0 dot 0 dot 1"),
    ]
    docs = documents(spark, [*EDGE_CASE_ROWS, *pii_rows])
    actual = [
        (row.doc_id, *(finding.start for finding in row.findings))
        for row in find_personal_data(docs).collect()
    ]
    assert sort_rows(actual) == sort_rows(
        [
            *((doc_id,) for doc_id, _ in EDGE_CASE_ROWS),
            (40, 2),
            (40, 2),
            (None, 100_000),
        ]
    )
    masked_df = mask_personal_data(docs)
    expected = [
        *EDGE_CASE_ROWS,
        (40, "é [EMAIL]"),
        (40, "é [EMAIL]"),
        (None, "x " * 50_000 + "[IP]"),
    ]
    assert masked_df.columns == docs.columns and sort_rows(
        masked_df.select("doc_id", "text").collect()
    ) == sort_rows(expected)
    assert (
        find_personal_data(no_docs).collect()
        == mask_personal_data(no_docs).collect()
        == []
    )


def test_pii_report_matches_reference_on_corpus(spark, medium_dir):
    texts = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.personal_data_report(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        row.n_email for row in rows
    )
    for row in rows:
        spans = [
            ":".join(map(str, span)) for span in reference_pii_spans(texts[row.doc_id])
        ]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(kind in span for span in spans) for kind in PATTERNS
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert [span for span in row.spans.split(",") if span in spans] == spans
