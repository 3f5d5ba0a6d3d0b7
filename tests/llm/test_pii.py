"""All numbers, addresses and secrets here are made up for the test."""

import ipaddress
import random
import re
from contextlib import suppress
from datetime import date, datetime, timedelta

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    documents,
    generate_prose,
    run_on_edge_cases,
)
from tests.support import assert_same_rows, read_table_rows
from tracklake.llm.feistel import Permutation
from tracklake.llm.pii import pseudonymise, restore, rewrite
from tracklake.llm.queries import SECRET_CONFIG_KEY, pseudonymised_texts

FORWARDS, BACKWARDS = (
    Permutation.from_secret("test", inverse) for inverse in (False, True)
)

VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "BE68 5390 0754 7034": "iban",
    "078-05-1120": "ssn",
    "192.0.2.17": "ip",
    "2001:db8::8a2e:370:7334": "ip",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ip",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+442079460958": "phone",
    "202 555 0143": "phone",
    "gb82 west 1234 5698 7654 32": "iban",
    "Jo.Doe+7@mail.example.com": "email",
    "josé@example.com": "email",
    "x@bücher.example": "email",
    "Müller.Groß-İ@example.com": "email",
    "Иван@пример.example": "email",
}

# Supported date formats, as strftime patterns.
DATE_LAYOUTS = """
    %Y-%m-%d|%Y/%-m/%-d|%d.%m.%Y|%-d.%-m.%Y|%m/%d/%Y|%-m/%-d/%Y|%B %-d, %Y|%b. %d %Y|%d-%b-%Y
""".strip().split("|")
DATES = [
    "February 29, 1984",
    "3rd of May 1990",
    "Sep. 21st, 2001",
    "07-Mar-1975",
    "1984-02-29",
]
DATES += ["29.02.1984", "2/9/1984", "25/12/1990"]
NON_PII_TEXT = """
    4111111111111112, DE89370400440532013001, 000-12-3456, 256.1.1.1, 1.2.3.4.5, 01.2.3.4,
    2019-02-30, 1492-10-12, Version 2.0, 3.14159265358979, x4111111111111111, 1,000,000, a@b, 1984,
    February 30, 2019, May 1984, 2th May 1990, 2019:10:30, 2001::db8::1, std::vector, 12:30:45
"""


def _pseudonymise_value(value):
    return rewrite(value, FORWARDS)[0]


def _layout(text):
    return [(c.isdigit(), c.isupper(), c.isascii()) if c.isalnum() else c for c in text]


def _parse_date(text):
    """Parse a date string in any supported format."""
    normalised = re.sub(r"(?<=\d)(st|nd|rd|th)| of", "", text)
    numeric_formats = ["%m %d %Y"] * ("/" in text) + ["%Y %m %d", "%d %m %Y"]
    for fmt in numeric_formats + ["%B %d %Y", "%b %d %Y", "%d %B %Y", "%d %b %Y"]:
        with suppress(ValueError):
            return datetime.strptime(
                " ".join(re.findall(r"\w+", normalised)), fmt
            ).date()
    raise ValueError(text)


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    outputs = [FORWARDS("test", value, size) for value in range(size)]
    assert sorted(outputs) == list(range(size))
    assert all(output != value for value, output in enumerate(outputs))
    assert [BACKWARDS("test", output, size) for output in outputs] == list(range(size))


@pytest.mark.parametrize("value", VALUES)
@pytest.mark.parametrize("setting", ["{}", "Très ({}).", "{}!! OK", "x\n{} AND"])
def test_pseudonymisation_preserves_format_and_is_reversible(value, setting):
    text = setting.format(value)
    start = setting.index("{")
    pseudonymised, spans = rewrite(text, FORWARDS)
    assert spans == [(VALUES[value], start, start + len(value))]
    assert pseudonymised == setting.format(_pseudonymise_value(value)) != text
    assert _layout(pseudonymised) == _layout(text)
    assert rewrite(pseudonymised, BACKWARDS) == (text, spans)
    assert rewrite(text, Permutation.from_secret("other"))[0] != pseudonymised


@pytest.mark.parametrize(
    "separator", [" ", ",", f" {generate_prose(1, 200)} "], ids=len
)
def test_detects_adjacent_pii_values(separator):
    for first in [*VALUES, *DATES]:
        for second in [*VALUES, *DATES]:
            expected = (
                _pseudonymise_value(first) + separator + _pseudonymise_value(second)
            )
            assert _pseudonymise_value(first + separator + second) == expected


def test_pseudonyms_are_valid():
    digits = [int(digit) for digit in reversed(_pseudonymise_value("4111111111111111"))]
    assert (
        sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    ) % 10 == 0
    iban = _pseudonymise_value("DE89370400440532013000")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(_pseudonymise_value("192.0.2.17"))
    days = [str(date(1999, 1, 1) + timedelta(offset)) for offset in range(1000)]
    assert len({date.fromisoformat(_pseudonymise_value(day)) for day in days}) == len(
        days
    )


def test_pseudonyms_are_consistent_across_formats():
    assert _pseudonymise_value("4111 1111 1111 1111").replace(
        " ", ""
    ) == _pseudonymise_value("4111111111111111")
    assert _pseudonymise_value("29.02.1984").split(".")[::-1] == _pseudonymise_value(
        "1984-02-29"
    ).split("-")
    assert (
        _pseudonymise_value("+1 (202) 555-0143")[-8:]
        == _pseudonymise_value("202-555-0143")[-8:]
    )
    day = date.fromisoformat(_pseudonymise_value("1984-02-29"))
    assert _pseudonymise_value("29 Feb 1984") == f"{day:%-d %b %Y}"
    assert _pseudonymise_value("202 555 0143").split() == _pseudonymise_value(
        "202-555-0143"
    ).split("-")
    assert _pseudonymise_value("de89370400440532013000").upper() == _pseudonymise_value(
        "DE89370400440532013000"
    )
    address = ipaddress.ip_address("2001:db8::a2e:70:7304")
    assert ipaddress.ip_address(
        _pseudonymise_value(str(address))
    ).exploded == _pseudonymise_value(address.exploded)
    assert _pseudonymise_value("JO@Example.com").lower() == _pseudonymise_value(
        "jo@example.com"
    )


def test_every_leap_year_date_has_same_pseudonym_in_all_formats():
    for day in (date(1984, 1, 1) + timedelta(offset) for offset in range(366)):
        formatted_dates = [
            day.strftime(fmt) for fmt in DATE_LAYOUTS + ["%d/%m/%Y"] * (day.day > 12)
        ]
        pseudonyms = list(map(_pseudonymise_value, formatted_dates))
        assert (
            len(set(map(_parse_date, pseudonyms))) == 1
            and _parse_date(pseudonyms[0]) != day
        )
        assert {_parse_date(rewrite(text, BACKWARDS)[0]) for text in pseudonyms} == {
            day
        }


@pytest.mark.parametrize("value", DATES)
def test_date_pseudonym_preserves_format_and_restores_to_same_date(value):
    def get_format_pattern(text):
        return re.sub("[0-9]+", "9", re.sub("[a-z]+", "a", re.sub("[A-Z]", "A", text)))

    pseudonymised, spans = rewrite(f"Très ({value}) {value}.", FORWARDS)
    assert [pseudonymised[start:end] for _, start, end in spans] == [
        _pseudonymise_value(value)
    ] * 2
    assert get_format_pattern(_pseudonymise_value(value)) == get_format_pattern(value)
    assert (
        _parse_date(rewrite(_pseudonymise_value(value), BACKWARDS)[0])
        == _parse_date(value)
        != _parse_date(_pseudonymise_value(value))
    )


def test_replaces_all_injected_pii_and_preserves_other_text(spark):
    rng, texts, expected = random.Random(0), [], []
    for seed in range(200):
        values = rng.sample([*VALUES, *DATES], 3)
        template = "".join(
            f"{generate_prose(seed + n, 12)} {{}}{end}" for n, end in enumerate(",\n.")
        )
        texts.append(template.format(*values))
        expected.append(
            (
                template.format(*map(_pseudonymise_value, values)),
                list(map(_pseudonymise_value, values)),
            )
        )
    rows = pseudonymise(documents(spark, texts), "test").orderBy("doc_id").collect()
    assert [
        (r.text, [r.text[s.start : s.end] for s in r.pii_spans]) for r in rows
    ] == expected


def test_numbers_that_fail_validation_are_unchanged():
    assert rewrite(NON_PII_TEXT, FORWARDS) == (NON_PII_TEXT, [])


def test_detects_pii_at_end_of_long_text():
    for filler in (VERY_LONG_TEXT, "1 " * 200_000, "a@" * 100_000):
        assert (
            _pseudonymise_value(f"{filler}; 078-05-1120")
            == f"{filler}; {_pseudonymise_value('078-05-1120')}"
        )


def test_handles_edge_case_rows(spark):
    rows = run_on_edge_cases(spark, lambda df: pseudonymise(df, "test"), ["pii_spans"])
    assert [
        rows[doc_id].text for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS
    assert all(row.pii_spans == [] for row in rows.values())
    with pytest.raises(ValueError, match="secret"):
        pseudonymise(documents(spark, []), "")


def test_sample_documents_round_trip(spark, data_dir, configure):
    configure({SECRET_CONFIG_KEY: "test"})
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(data_dir, "documents")
    }
    pseudonymised_df = pseudonymised_texts(spark, data_dir)
    rows = pseudonymised_df.collect()
    assert all((row.text != texts[row.doc_id]) == (row.n_pii > 0) for row in rows)
    assert {span.kind for row in rows for span in row.pii_spans} >= {
        "card",
        "email",
        "ip",
        "phone",
    }
    assert_same_rows(
        restore(pseudonymised_df, "test").select("doc_id", "text").collect(),
        texts.items(),
    )
