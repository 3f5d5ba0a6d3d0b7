"""Replace personal numbers, dates and e-mail addresses with format-preserving pseudonyms.

Each value that passes its format's validation is mapped to a valid value with the same layout by a
permutation keyed with a secret. The mapping is collision-free and deterministic across documents
and runs, and needs no shared lookup table or shuffle. Names and postal addresses are not detected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tracklake.llm.columns import unused_column_name
from tracklake.llm.feistel import Permutation
from tracklake.llm.pii_formats import PII_FORMATS
from tracklake.llm.texts import with_text_results

# Every PII value contains one of these characters and extends a bounded distance on either side.
_CANDIDATE_PATTERN = re.compile("[0-9@]+")
_REACH_BEFORE, _REACH_AFTER = 64, 540


class Span(NamedTuple):
    """The kind of a replaced value and its half-open character range in the rewritten text."""

    kind: str
    start: int
    end: int


def pseudonymise(docs: DataFrame, secret: str) -> DataFrame:
    """Replace PII in ``text`` and add ``pii_spans`` with ``kind``, ``start`` and ``end`` fields.

    The kinds are ``email``, ``iban``, ``card``, ``ssn``, ``ip``, ``date`` and ``phone``. Numbers
    with a wrong check digit and invalid dates are left unchanged. Null or empty texts pass through
    with no spans. Texts are never truncated, and rows are processed independently, including
    duplicates. An existing ``pii_spans`` column is replaced; other columns are preserved.

    Overlapping matches take precedence in the order listed above, except that IPv6 comes second.
    Within a kind, the leftmost match wins. E-mail addresses may contain Latin, Greek or Cyrillic
    letters, and IPv6 addresses must be public. Dates may be numeric or use an English month name.
    Slash-separated dates are parsed month-first unless the first number is over 12. A date maps to
    the same pseudonym in all these layouts, so its length may change.
    """
    return _rewrite_texts(docs, Permutation.from_secret(secret))


def restore(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse ``pseudonymise`` using the same secret.

    Dates are restored to the same day, but their padding, month name or field order may differ.
    """
    return _rewrite_texts(docs, Permutation.from_secret(secret, backwards=True))


def rewrite(text: str, permutation: Permutation) -> tuple[str, list[Span]]:
    """Return the text with every valid PII value permuted, and the spans of the replacements."""
    parts, spans, cursor, length_delta = [], [], 0, 0
    for start, end in _find_candidate_ranges(text):
        for span, pseudonym in sorted(
            _find_replacements(text, start, end, permutation), key=lambda x: x[0].start
        ):
            parts += [text[cursor : span.start], pseudonym]
            spans.append(
                Span(
                    span.kind,
                    span.start + length_delta,
                    span.start + length_delta + len(pseudonym),
                )
            )
            cursor = span.end
            length_delta = spans[-1].end - span.end
    return "".join([*parts, text[cursor:]]), spans


def _rewrite_texts(docs: DataFrame, permutation: Permutation) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> tuple[list, list]:
        results = [rewrite(text, permutation) for text in texts.to_pylist()]
        return [text if spans else None for text, spans in results], [
            spans for _, spans in results
        ]

    rewritten_col = unused_column_name(docs, "changed")
    schema = f"{rewritten_col} string, pii_spans array<struct<kind: string, start: int, end: int>>"
    rewritten_df = with_text_results(docs, rewrite_batch, schema)
    return rewritten_df.withColumn("text", coalesce(rewritten_col, "text")).drop(
        rewritten_col
    )


def _find_candidate_ranges(text: str) -> list[list[int]]:
    """Return the non-overlapping ranges that could contain PII. Most prose has none."""
    ranges: list[list[int]] = []
    for match in _CANDIDATE_PATTERN.finditer(text):
        start = max(match.start() - _REACH_BEFORE, 0)
        end = match.end() + _REACH_AFTER
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    return ranges


def _find_replacements(
    text: str, start: int, end: int, permutation: Permutation
) -> Iterator[tuple[Span, str]]:
    replaced_mask = bytearray(end - start)
    for kind, pattern, make_pseudonym in PII_FORMATS:
        position = start
        while match := pattern.search(text, position, end):
            match_start = match.start()
            position = match.start() + 1
            # A match that overlaps a higher-priority value may still be valid up to the overlap.
            if (
                overlap_offset := replaced_mask.find(
                    1, match_start - start, match.end() - start
                )
            ) >= 0:
                match = pattern.match(text, match_start, start + overlap_offset)
            if match and (pseudonym := make_pseudonym(match[0], permutation)):
                position = (
                    match.end() if kind == "date" else match_start + len(pseudonym)
                )
                replaced_mask[match_start - start : position - start] = b"\x01" * (
                    position - match_start
                )
                yield Span(kind, match_start, position), pseudonym
