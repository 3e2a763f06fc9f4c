"""Detection, validation and format-preserving pseudonymisation for each PII type.

A pseudonymiser takes a candidate match and a permutation. It returns ``None`` if the candidate is
invalid, and otherwise another valid value in the same format.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from datetime import date
from itertools import product
from math import prod
from string import ascii_lowercase, digits

# Maps (value, domain size, tweak) to another value in the same domain.
Permutation = Callable[[int, int, str], int]

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {name[:3]: number for number, name in enumerate(_MONTHS, 1)}
# Order matters: an ambiguous date is parsed with the first matching layout.
_DATE_LAYOUTS = tuple(
    dict.fromkeys(
        layout.replace("{m}", month).replace("{d}", day)
        for layout in (
            *("{y}-{m}-{d}", "{y}/{m}/{d}", "{m}/{d}/{y}", "{d}/{m}/{y}"),
            *("{d}.{m}.{y}", "{d}-{m}-{y}", "{m}-{d}-{y}"),
            *(
                "{name} {d}, {y}",
                "{d} {name} {y}",
                "{name:.3} {d}, {y}",
                "{d} {name:.3} {y}",
            ),
        )
        for month, day in (
            ("{m:02}", "{d:02}"),
            *product(("{m}", "{m:02}"), ("{d}", "{d:02}")),
        )
    )
)


def _permute_fields(
    fields: Sequence, alphabets: Sequence[Sequence], permute: Permutation, tweak: str
) -> list:
    """Encode the fields as a mixed-radix integer, permute it and decode it back into fields."""
    number = 0
    for field, alphabet in zip(fields, alphabets):
        number = number * len(alphabet) + alphabet.index(field)
    number = permute(number, prod(map(len, alphabets)), tweak)
    permuted = []
    for alphabet in reversed(alphabets):
        number, index = divmod(number, len(alphabet))
        permuted.append(alphabet[index])
    return permuted[::-1]


def _permute_characters(text: str, permute: Permutation, tweak: str) -> str:
    """Permute a string, mapping digits to digits and letters to letters."""
    alphabets = [
        digits if character in digits else ascii_lowercase for character in text
    ]
    return "".join(_permute_fields(text, alphabets, permute, tweak))


def _normalise_value(text: str) -> str:
    """Strip everything except ASCII letters and digits, and lowercase the result."""
    return re.sub("[^0-9A-Za-z]", "", text).lower()


def _restore_formatting(text: str, value: str) -> str:
    """Apply the separators and letter case of ``text`` to a normalised value."""
    characters = iter(value)

    def replace_character(match: re.Match) -> str:
        return next(characters).upper() if match[0].isupper() else next(characters)

    return re.sub("[0-9A-Za-z]", replace_character, text)


def _with_luhn_digit(number: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(number))
    )
    return f"{number}{-sum(sum(divmod(value, 10)) for value in weighted) % 10}"


def _pseudonymise_card(text: str, permute: Permutation) -> str | None:
    """Pseudonymise a card number, keeping the leading network digit and a valid Luhn checksum."""
    number = _normalise_value(text)
    if _with_luhn_digit(number[:-1]) != number:
        return None
    account = _permute_characters(number[1:-1], permute, f"card {number[0]}")
    return _restore_formatting(text, _with_luhn_digit(number[0] + account))


def _with_iban_check_digits(country: str, account: str) -> str:
    as_number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{country}{98 - as_number % 97:02}{account}"


def _pseudonymise_iban(text: str, permute: Permutation) -> str | None:
    """Pseudonymise an IBAN, keeping the country code and recomputing the check digits."""
    value = _normalise_value(text)
    country, account = value[:2], value[4:]
    if not 15 <= len(value) <= 34 or _with_iban_check_digits(country, account) != value:
        return None
    account = _permute_characters(account, permute, f"iban {country}")
    return _restore_formatting(text, _with_iban_check_digits(country, account))


def _pseudonymise_ssn(text: str, permute: Permutation) -> str | None:
    """Pseudonymise a US Social Security number, cycle-walking until the result is issuable."""
    is_valid_ssn = re.compile(r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)").match
    if not is_valid_ssn(number := _normalise_value(text)):
        return None
    while not is_valid_ssn(number := _permute_characters(number, permute, "ssn")):
        pass
    return _restore_formatting(text, number)


def _pseudonymise_phone(text: str, permute: Permutation) -> str | None:
    """Pseudonymise a phone number, keeping the country code.

    The preserved prefix is the leading 1 for North America, and otherwise the first three digits.
    """
    number = _normalise_value(text)
    is_north_american = not text.startswith("+") or number.startswith("1")
    prefix_len = len(number) - 10 if is_north_american else 3
    tweak = "phone 1" if is_north_american else f"phone {number[:prefix_len]}"
    return _restore_formatting(
        text,
        number[:prefix_len] + _permute_characters(number[prefix_len:], permute, tweak),
    )


def _pseudonymise_ipv4(text: str, permute: Permutation) -> str | None:
    """Pseudonymise an IPv4 address, keeping the number of digits in each octet."""
    range_by_length = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    fields = text.split(".")
    octets = [int(field) for field in fields]
    ranges = [range_by_length[len(field)] for field in fields]
    if not all(octet in allowed for octet, allowed in zip(octets, ranges)):
        return None
    return ".".join(map(str, _permute_fields(octets, ranges, permute, "ipv4")))


def _pseudonymise_email(text: str, permute: Permutation) -> str | None:
    """Pseudonymise an email, keeping the top-level domain, punctuation and accented letters."""
    name, _, tld = text.rpartition(".")
    permuted = _permute_characters(
        _normalise_value(name), permute, f"email {tld.lower()}"
    )
    return f"{_restore_formatting(name, permuted)}.{tld}"


def _format_date(layout: str, ordinal: int) -> str:
    day = date.fromordinal(ordinal)
    return layout.format(
        y=day.year, m=day.month, d=day.day, name=_MONTHS[day.month - 1]
    )


def _parse_date(text: str) -> tuple[str, int] | None:
    """Parse a date into ``(layout, ordinal)``, or return ``None`` if it cannot be parsed."""
    fields = re.findall(r"\w+", text)
    *month_and_day, year = sorted(
        _MONTH_NUMBERS.get(field[:3]) or int(field) for field in fields
    )
    ordinals = []
    for month, day in (month_and_day, month_and_day[::-1]):
        try:
            ordinals.append(date(year, month, day).toordinal())
        except ValueError:
            continue
    candidates = product(_DATE_LAYOUTS, ordinals)
    return next(
        (candidate for candidate in candidates if _format_date(*candidate) == text),
        None,
    )


def _pseudonymise_date(text: str, permute: Permutation) -> str | None:
    """Pseudonymise a date, cycle-walking until the result round-trips in the same layout."""
    if (parsed := _parse_date(text)) is None:
        return None
    layout, ordinal = parsed
    while True:
        ordinal = FIRST_DAY + permute(
            ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date"
        )
        if _parse_date(formatted := _format_date(layout, ordinal)) == (layout, ordinal):
            return formatted


PSEUDONYMISERS: dict[str, Callable[[str, Permutation], str | None]] = {
    "email": _pseudonymise_email,
    "iban": _pseudonymise_iban,
    "card": _pseudonymise_card,
    "ssn": _pseudonymise_ssn,
    "ipv4": _pseudonymise_ipv4,
    "date": _pseudonymise_date,
    "phone": _pseudonymise_phone,
}

_MONTH_PATTERN = "|".join([*_MONTHS, *_MONTH_NUMBERS])
_YEAR_PATTERN = r"(?:19|20)\d\d"
# Numbers embedded in a word or in a longer dotted number are not matched.
PII_CANDIDATE_PATTERN = re.compile(
    rf"""
    (?<![\wÀ-ɏ])
        (?P<email> [\wÀ-ɏ][\wÀ-ɏ.%+-]{{0,63}}+ @ (?:[\w-]{{1,63}}\.){{1,8}} [A-Za-z]{{2,24}} )
    | (?<![A-Za-z\d]) (?<!\d\.) (?:
        (?P<iban> [A-Z]{{2}}\d\d (?:[ ]?[A-Z\d]{{4}}){{2,7}} (?:[ ]?[A-Z\d]{{1,3}})? )
      | (?P<card> [2-6]\d{{3}} (?: \d{{9,15}} | (?:[ -]\d{{4}}){{3}} | [ -]\d{{6}}[ -]\d{{4,5}} ) )
      | (?P<ssn> \d{{3}}-\d\d-\d{{4}} )
      | (?P<ipv4> \d{{1,3}} (?:\.\d{{1,3}}){{3}} )
      | (?P<date> {_YEAR_PATTERN}[/-]\d\d?[/-]\d\d? | \d\d?[/.-]\d\d?[/.-]{_YEAR_PATTERN}
            | (?:{_MONTH_PATTERN})[ ]\d\d?,[ ]{_YEAR_PATTERN} | \d\d?[ ](?:{_MONTH_PATTERN})[ ]{_YEAR_PATTERN} )
      | (?P<phone> (?:\+1[ .-]?|1[.-])? (?:\(\d{{3}}\)[ ]?|\d{{3}}[ .-]) \d{{3}}[ .-]\d{{4}}
            | \+1[ ]?\d{{10}} | \+[2-9] (?:\)?[ .-]?\(?\d){{7,14}} (?![/-]\d) )
    ) (?! \.?\d | (?!T\d)[A-Za-z] )
    """,
    re.VERBOSE | re.ASCII,
)
