"""Supported PII formats, with detection, validation and format-preserving pseudonymisation.

Each format's handler takes the text matched by its pattern and returns another valid value in the
same format, or ``None`` if the match fails validation. Only dates may change in length.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date
from ipaddress import IPv6Address
from itertools import filterfalse
from typing import NamedTuple

from tracklake.llm.feistel import Permutation

_FIRST_DAY = date(1900, 1, 1).toordinal()
_END_DAY = date(2100, 1, 1).toordinal()

# English month names, abbreviated to their first three letters.
_MONTHS = (
    "January February March April May June July August September October November December"
).split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]

# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Lookarounds that prevent matches inside a longer word, number, decimal or dotted version.
_BEFORE = r"(?<![0-9A-Za-z])(?<!\d\.)"
_AFTER = r"(?![0-9A-Za-z]|\.\d)"

# Code point ranges for accented Latin, Greek and Cyrillic letters, and for combining accents.
_SCRIPT_RANGES = (
    range(0xC0, 0x250),
    range(0x1E00, 0x1F00),
    range(0x386, 0x3CF),
    range(0x400, 0x500),
)
_ACCENTS = "\u0300-\u036f"

_DATE_FIELD = re.compile("[0-9]+|[A-Za-z]+")


class PiiFormat(NamedTuple):
    kind: str
    pattern: re.Pattern[str]
    pseudonym: Callable[[str, Permutation], str | None]


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    number = "".join(str(int(character, 36)) for character in f"{account}{country}00")
    return f"{98 - int(number) % 97:02d}"


def _has_case_pair(letter: str) -> bool:
    """Return whether a letter has a one-to-one uppercase/lowercase mapping."""
    swapped = letter.swapcase()
    return swapped != letter and len(swapped) == 1 and swapped.swapcase() == letter


def _build_alphabets() -> dict[str, str]:
    """Map each digit or lowercase letter to the alphabet it is permuted within.

    Letters without a case pair, such as ß, get separate alphabets.
    """
    alphabets = [string.digits, string.ascii_lowercase]
    for script in _SCRIPT_RANGES:
        letters = [letter for letter in map(chr, script) if letter.isalpha()]
        paired = [
            c for c in letters if _has_case_pair(c) and ord(c.swapcase()) in script
        ]
        unpaired = [letter for letter in letters if not _has_case_pair(letter)]
        case_groups = (filter(str.islower, paired), filter(str.isupper, unpaired))
        alphabets += map("".join, (*case_groups, filterfalse(str.isupper, unpaired)))
    return {character: alphabet for alphabet in alphabets for character in alphabet}


_ALPHABETS = _build_alphabets()


def _permute_email(text: str, permute: Permutation) -> str:
    """Permute only the local part, preserving case, character class and script at each position."""
    local_part, domain = text.split("@")
    lowercase = "".join(
        letter.lower() if _has_case_pair(letter) else letter for letter in local_part
    )
    permuted = _permute_characters(f"email {domain.lower()}", lowercase, permute)
    return f"{_match_case(local_part, permuted)}@{domain}"


def _permute_iban(text: str, permute: Permutation) -> str | None:
    """Permute an IBAN, preserving its country code.

    The match may include a short trailing word, so retry without it if the checksum fails.
    """
    compact = text.replace(" ", "").upper()
    country = compact[:2]
    check_digits = compact[2:4]
    account = compact[4:]
    if len(account) < 11:
        return None
    if check_digits != iban_check_digits(country, account):
        return _permute_iban(text.rpartition(" ")[0], permute)
    account = _permute_characters(f"iban {country}", account.lower(), permute).upper()
    permuted = _apply_layout(
        text, country + iban_check_digits(country, account) + account
    )
    return permuted.lower() if text.islower() else permuted


def _permute_card(text: str, permute: Permutation) -> str | None:
    """Permute a card number, preserving the first digit, which identifies the network."""
    digits = _extract_digits(text)
    if digits[-1] != luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_characters(
        f"card {digits[0]}", digits[1:-1], permute
    )
    return _apply_layout(text, payload + luhn_check_digit(payload))


def _permute_ssn(text: str, permute: Permutation) -> str | None:
    def is_valid_ssn(number: int) -> bool:
        area = number // 10**6
        group = number // 10**4 % 100
        serial = number % 10**4
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    number = int(_extract_digits(text))
    if not is_valid_ssn(number):
        return None
    return _apply_layout(text, f"{permute('ssn', number, 10**9, is_valid_ssn):09d}")


def _permute_ipv4(text: str, permute: Permutation) -> str | None:
    octets = [int(part) for part in text.split(".")]
    choices = [_OCTET_RANGES[len(part)] for part in text.split(".")]
    if not all(octet in allowed for octet, allowed in zip(octets, choices)):
        return None
    return ".".join(map(str, _permute_choices("ip", octets, choices, permute)))


def _permute_ipv6(text: str, permute: Permutation) -> str | None:
    """Permute an IPv6 address, preserving its first digit.

    Leading zeros are also preserved so that equivalent notations map to the same address.
    """
    try:
        IPv6Address(text)
    except ValueError:
        return None
    lowercase, choices = text.lower(), [text[0]]
    for position, character in enumerate(lowercase[1:], 1):
        is_leading = not lowercase[:position].rpartition(":")[2].strip("0")
        if character == ":" or (is_leading and character == "0"):
            choices.append(character)
        else:
            choices.append(
                "abcdef" if character.isalpha() else string.digits[int(is_leading) :]
            )
    return _match_case(text, _permute_choices("ipv6", lowercase, choices, permute))


def _permute_numeric_date(text: str, permute: Permutation) -> str | None:
    """Permute a numeric date, preserving field order unless the day would be parsed as the month."""
    if not (parsed := _parse_numeric_date(text)):
        return None
    day_number, field_order = parsed
    permuted = _permute_day(day_number, permute)
    separator = text.strip(string.digits)[0]
    if separator == "/" and field_order[0] == "day" and permuted.day <= 12:
        field_order = ("month", "day", "year")
    width = min(map(len, text.split(separator)))
    return separator.join(
        str(getattr(permuted, name)).zfill(width) for name in field_order
    )


def _permute_day(day_number: int, permute: Permutation) -> date:
    """Permute a date within 1900-2099. The mapping is independent of the date's format."""
    return date.fromordinal(
        _FIRST_DAY + permute("date", day_number, _END_DAY - _FIRST_DAY)
    )


def _parse_numeric_date(text: str) -> tuple[int, tuple[str, ...]] | None:
    """Return the day number and field order. Ambiguous slash-separated dates are month-first."""
    fields = re.split(r"\D", text)
    if len(fields[0]) == 4:
        field_order = ("year", "month", "day")
    elif "/" in text and int(fields[0]) <= 12:
        field_order = ("month", "day", "year")
    else:
        field_order = ("day", "month", "year")
    day_number = _day_number(**dict(zip(field_order, map(int, fields))))
    return None if day_number is None else (day_number, field_order)


def _permute_textual_date(text: str, permute: Permutation) -> str | None:
    """Permute a textual date, preserving whether the month name is abbreviated.

    "May" counts as abbreviated when followed by a full stop or a hyphen.
    """
    day, year = re.findall(r"\d+", text)
    (month,) = re.findall("[A-Z][a-z]+", text)
    month_names = (
        _MONTHS
        if month in _MONTHS and not re.search("May[.-]", text)
        else _SHORT_MONTHS
    )
    if (
        day_number := _day_number(int(year), month_names.index(month) + 1, int(day))
    ) is None:
        return None
    permuted = _permute_day(day_number, permute)
    replacements = {
        day: str(permuted.day).zfill(2 if day.startswith("0") else 1),
        month: month_names[permuted.month - 1],
        year: str(permuted.year),
        _ordinal_suffix(int(day)): _ordinal_suffix(permuted.day),
        "of": "of",
    }
    if not set(_DATE_FIELD.findall(text)) <= replacements.keys():
        return None
    return _DATE_FIELD.sub(lambda match: replacements[match[0]], text)


def _day_number(year: int, month: int, day: int) -> int | None:
    try:
        ordinal = date(year, month, day).toordinal()
    except ValueError:
        return None
    return ordinal - _FIRST_DAY if _FIRST_DAY <= ordinal < _END_DAY else None


def _ordinal_suffix(day: int) -> str:
    return "th" if 10 < day < 14 else {1: "st", 2: "nd", 3: "rd"}.get(day % 10, "th")


def _permute_phone(text: str, permute: Permutation) -> str:
    """Permute a phone number, preserving up to the first two digits of its country code.

    Also preserve whether a North American area code and exchange start with 2-9, as valid ones do.
    """
    digits = _extract_digits(text)
    prefix_length = (
        (1 if digits[0] in "17" else 2) if text[0] == "+" else len(digits) - 10
    )
    number = digits[prefix_length:]
    choices = [string.digits] * len(number)
    for position in (0, 3) if len(number) == 10 else ():
        choices[position] = "01" if number[position] in "01" else "23456789"
    permuted = "".join(_permute_choices("phone", number, choices, permute))
    return _apply_layout(text, digits[:prefix_length] + permuted)


def _extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _apply_layout(template: str, characters: str) -> str:
    """Replace the letters and digits in ``template`` with ``characters``, in order."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if original.isalnum() else original for original in template
    )


def _match_case(template: str, characters: Sequence[str]) -> str:
    upper_mask = (
        original.isupper() and _has_case_pair(original) for original in template
    )
    return "".join(
        c.upper() if is_upper else c for is_upper, c in zip(upper_mask, characters)
    )


def _permute_characters(domain: str, text: str, permute: Permutation) -> str:
    """Permute a string, keeping each character within its alphabet and punctuation unchanged."""
    choices = [_ALPHABETS.get(character, character) for character in text]
    return "".join(_permute_choices(domain, text, choices, permute))


def _permute_choices(
    domain: str, values: Sequence, choices: Sequence[Sequence], permute: Permutation
) -> list:
    """Encode ``values`` as a mixed-radix integer over ``choices``, permute it and decode it."""
    encoded = 0
    for value, allowed in zip(values, choices):
        encoded = encoded * len(allowed) + allowed.index(value)
    encoded = permute(domain, encoded, math.prod(map(len, choices)))
    permuted = []
    for allowed in reversed(choices):
        encoded, index = divmod(encoded, len(allowed))
        permuted.append(allowed[index])
    return permuted[::-1]


def _compile_pattern(
    pattern: str, before: str = _BEFORE, after: str = _AFTER
) -> re.Pattern[str]:
    return re.compile(f"{before}(?:{pattern}){after}", re.ASCII)


_LOWERCASE_LETTERS = "".join(filter(str.isalpha, _ALPHABETS))
_LETTERS = (
    _LOWERCASE_LETTERS
    + "".join(filter(_has_case_pair, _LOWERCASE_LETTERS)).upper()
    + _ACCENTS
)
_DOMAIN = rf"(?:[0-9{_LETTERS}-]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}"
_EMAIL = rf"[0-9{_LETTERS}][0-9{_LETTERS}_.%+'-]{{0,63}}@{_DOMAIN}"
_IBAN = r"[A-Z]{2}\d\d(?:[0-9A-Z]{11,30}|(?: [0-9A-Z]{4}){2,7}(?: [0-9A-Z]{1,3})?)"
_CARD = r"4\d{12}|\d{14,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})"
_NUMERIC_DATE = r"\d{4}([-/.])\d\d?\1\d\d?|\d\d?([-/.])\d\d?\2\d{4}"
_DAY = r"\d\d?(?:st|nd|rd|th)?"
_MONTH = rf"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})\.?"
_TEXTUAL_DATE = rf"(?:{_DAY}(?: of |[ -]){_MONTH}|{_MONTH} {_DAY}),?[ -]\d{{4}}"
_PUBLIC_IPV6 = r"[23][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}"
_AREA_CODE = r"\(\d{3}\) ?|\d{3}[.-]|[2-9]\d\d (?=[2-9])"
_NORTH_AMERICAN_PHONE = rf"(?:\+?1[ .-]?)?(?:{_AREA_CODE})\d{{3}}[ .-]\d{{4}}"
_INTERNATIONAL_PHONE = r"\+[1-9](?:\)?[ .-]?\(?\d){7,14}"

# Listed in priority order: earlier formats take precedence when matches overlap.
PII_FORMATS = (
    PiiFormat(
        "email", _compile_pattern(_EMAIL, f"(?<![0-9{_LETTERS}])", ""), _permute_email
    ),
    PiiFormat("ip", _compile_pattern(_PUBLIC_IPV6), _permute_ipv6),
    PiiFormat("iban", _compile_pattern(f"{_IBAN}|{_IBAN.lower()}"), _permute_iban),
    PiiFormat("card", _compile_pattern(_CARD, _BEFORE + r"(?<!\+)"), _permute_card),
    PiiFormat("ssn", _compile_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    PiiFormat("ip", _compile_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _permute_ipv4),
    PiiFormat(
        "date",
        _compile_pattern(_NUMERIC_DATE, after=rf"(?:{_AFTER}|(?=T\d))"),
        _permute_numeric_date,
    ),
    PiiFormat("date", _compile_pattern(_TEXTUAL_DATE), _permute_textual_date),
    PiiFormat("phone", _compile_pattern(_NORTH_AMERICAN_PHONE), _permute_phone),
    PiiFormat("phone", _compile_pattern(_INTERNATIONAL_PHONE), _permute_phone),
)
