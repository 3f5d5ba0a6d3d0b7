"""Name normalization, from basic cleanup to fuzzy keys for matching recordings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_replace,
    trim,
    when,
)

# Annotations that identify a featured artist or an edition rather than a different recording.
# "Live", "Remix" and the like are deliberately excluded.
_FEATURING_MARKER = r"(?:feat|ft|featuring)\b"
_FEATURED_ARTIST_PATTERN = (
    rf"{_FEATURING_MARKER}\.?+\s*+(?!{_FEATURING_MARKER}|and\b)[^\s()\[\]&+,-]"
)
_EDITION_PATTERN = (
    r"\b(?:(?:\d{4}|\d+(?:st|nd|rd|th)|digital(?:ly)?|super)\s+)*"
    r"(?:remaster(?:ed)?|explicit|clean|deluxe|expanded|anniversary|bonus track"
    r"|(?:album|single|lp) version|mono|stereo)"
    r"(?:\s+(?:\d{4}|edition|version))*\b"
)
_ANNOTATION_PATTERNS = (
    rf"[(\[]\s*{_FEATURED_ARTIST_PATTERN}[^()\[\]]*[)\]]",
    rf"{_EDITION_PATTERN}(?=[^()\[\]]*[)\]])",
    rf"(?={_EDITION_PATTERN})(?<=\s-\s.{{0,80}}){_EDITION_PATTERN}",
    rf"\s{_FEATURED_ARTIST_PATTERN}[^(\[-]*",
)
# Cheap prefilter: every annotation pattern requires one of these, and most names contain none.
_ANNOTATION_PREFILTER = r"[)\]-]|f(?:ea)?t"
_ARTICLE_PATTERNS = (r"^\s*the\s", r",\s*the\s*$")
_ACCENT_PATTERN = r"\p{InCombiningDiacriticalMarks}"


def normalize_unicode(text: Column | str, form: str) -> Column:
    """Normalize text to a Unicode form, using a pandas UDF as Spark has no built-in for this."""
    return pandas_udf(lambda series: series.str.normalize(form), "string")(text)


def normalize_name(name: Column | str) -> Column:
    """Trim, NFC-normalize and lowercase a name."""
    return lower(normalize_unicode(trim(name), "NFC"))


def match_key(name: Column | str) -> Column:
    """Build a lowercase alphanumeric key without accents, articles, featured artists or editions.

    Falls back to the original name if the key would be empty, e.g. for a symbol-only name.
    """
    normalized = regexp_replace(
        lower(normalize_unicode(name, "NFKD")), _ACCENT_PATTERN, ""
    )
    stripped = when(
        normalized.rlike(_ANNOTATION_PREFILTER),
        regexp_replace(
            normalized, "|".join((*_ANNOTATION_PATTERNS, *_ARTICLE_PATTERNS)), ""
        ),
    ).otherwise(regexp_replace(normalized, "|".join(_ARTICLE_PATTERNS), ""))
    key = regexp_replace(
        regexp_replace(stripped, r"[&+]", "and"), r"[^\p{L}\p{M}\p{N}]", ""
    )
    return coalesce(nullif(key, lit("")), name)
