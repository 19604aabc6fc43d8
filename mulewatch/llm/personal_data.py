"""Detect and mask PII: e-mail addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Each detector runs on both the original and the deobfuscated text. Matches from the second pass are mapped back to
source offsets and never replace those from the first. Documents are processed without a shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulewatch.llm.batches import select_id_and_text, make_text_udf, sanitize_text
from mulewatch.llm.deobfuscation import normalise

FINDINGS_SCHEMA = "array<struct<kind: string, start: long, end: long, value: string, disguised: boolean>>"

Span = tuple[int, int]

_FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int64",
        "end": "int64",
        "value": "string",
        "disguised": "bool",
    }
)
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


class Finding(NamedTuple):
    """A detected identifier and its span in code points, from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    value: str
    disguised: bool


def _find_emails(text: str) -> Iterator[Span]:
    """Yield the leftmost e-mail matches, scanning outwards from each ``@`` to avoid retrying at every letter."""
    last_at_sign = last_match_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(last_at_sign, last_match_end)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        last_at_sign = domain.start()
        if start < domain.start():
            last_match_end = domain.end()
            yield start, last_match_end


def _extract_digits(candidate: str) -> str:
    return re.sub("[^0-9]", "", candidate)


def _is_ipv4_address(candidate: str) -> bool:
    return all(
        len(octet) < 4 and int(octet or 0) < 256
        for octet in (part.lstrip("0") for part in candidate.split("."))
    )


def _is_card_number(candidate: str) -> bool:
    """Return whether the candidate has 14 to 19 digits and passes the Luhn check."""
    if len(candidate) < 14 or not 14 <= len(digits := _extract_digits(candidate)) <= 19:
        return False
    return (
        sum(map(int, digits[::-2]))
        + sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _matches(
    pattern: str, is_valid: Callable[[str], bool]
) -> Callable[[str], Iterator[Span]]:
    """Build a detector for the leftmost regex matches that pass ``is_valid``. Rejected matches are not rescanned."""
    find_matches = re.compile(pattern).finditer
    return lambda text: (
        match.span() for match in find_matches(text) if is_valid(match[0])
    )


DETECTORS = {
    "email": _find_emails,
    # The lookbehind prevents the match from being retried at every digit of a long number.
    "ip": _matches(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": _matches(r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": _matches(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 10 <= len(_extract_digits(candidate)) <= 15,
    ),
}


def findings(text: str) -> list[Finding]:
    """Return the identifiers in a text, sorted by start offset, then ``DETECTORS`` order, then end offset."""
    normalised, results = normalise(text), []
    for kind, detect in DETECTORS.items():
        by_span = {
            (start, end): Finding(kind, start, end, text[start:end], False)
            for start, end in detect(text)
        }
        for start, end in detect(normalised.text) if normalised.text != text else ():
            span = normalised.source_span(start, end)
            by_span.setdefault(
                span, Finding(kind, *span, normalised.text[start:end], True)
            )
        results += sorted(by_span.values())
    return sorted(results, key=lambda finding: finding.start)


def mask_text(text: str) -> str:
    """Replace each identifier with a tag such as ``[EMAIL]``. Overlapping findings share the first one's tag."""
    parts, cursor = [], 0
    for finding in findings(text):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def _detect_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [findings(text) for text in texts.to_pylist()], pa.list_(_FINDING_ARROW_TYPE)
    )


def _mask_batch(texts: pa.Array) -> pa.Array:
    return pa.array([mask_text(text) for text in texts.to_pylist()], pa.string())


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``findings`` (see ``FINDINGS_SCHEMA``) for every row, without a shuffle.

    A finding is ``disguised`` if it was detected only after deobfuscation. Findings may overlap, and those with the
    same start are ordered by kind. Null and empty texts have no findings. Long texts are scanned in linear time without
    truncation. Rows are processed independently, so duplicate rows and null ids are preserved. Empty input gives an
    empty result, and other columns are ignored.
    """
    detect_udf = make_text_udf(
        docs.sparkSession, lambda: _detect_batch, FINDINGS_SCHEMA
    )
    return select_id_and_text(docs).select(
        "doc_id", detect_udf(F.col("text")).alias("findings")
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Apply ``mask_text`` to the ``text`` column, keeping all rows and columns. Null texts stay null."""
    mask_udf = make_text_udf(docs.sparkSession, lambda: _mask_batch, "string")
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), mask_udf(sanitize_text()))
    )
