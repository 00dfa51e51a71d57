"""PII formats, with the rules to detect, validate, parse and render each one.

A value is parsed into symbols for which every combination is valid, so any permutation of the
combinations yields a valid value of the same kind. Separators and letter case are not encoded as
symbols, so a value gets the same pseudonym regardless of its formatting.
"""

import string
from abc import ABC, abstractmethod

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    instr,
    lit,
    overlay,
    pmod,
    regexp_extract_all,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    try_to_date,
    when,
    year,
    zip_with,
)

from aerotally.llm.feistel import bind

# Country codes in the ISO 13616 registry, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def interleave(fragments: Column, replacements: Column) -> Column:
    """Rejoin the ``fragments`` of a split text with ``replacements`` in place of the delimiters."""
    return array_join(
        zip_with(fragments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _with_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so it cannot match inside a longer number or alphanumeric code."""
    return rf"(?<![0-9A-Za-z])(?<![0-9][.-])(?:{pattern})(?![A-Za-z]*+[0-9]|[.-][0-9])"


def _extract_numbers(value: Column, pattern: str = "[0-9]") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<long>")


def _replace_numbers(value: Column, numbers: Column, pattern: str = "[0-9]") -> Column:
    return interleave(split(value, pattern), numbers)


def _drop_first(items: Column, count: Column | int) -> Column:
    return F.slice(items, lit(count) + 1, size(items))


class Format(ABC):
    """A text format for one kind of PII. Methods expect a value that matches ``pattern``."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return lit(True)

    @abstractmethod
    def symbols(self, value: Column) -> Column:
        """Return the part of a valid value to permute, as an array of integers."""

    def radices(self, value: Column) -> Column:
        """Return the number of possible values for each symbol."""
        return array_repeat(lit(10), size(self.symbols(value)))

    @abstractmethod
    def write(self, value: Column, symbols: Column) -> Column:
        """Render ``value`` with its symbols replaced by ``symbols``."""


class Card(Format):
    """Payment card numbers that pass the Luhn check. The first digit (the network) is preserved."""

    kind = "card"
    pattern = _with_boundaries(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    )

    def is_valid(self, value: Column) -> Column:
        return self._luhn(_extract_numbers(value)) == 0

    def symbols(self, value: Column) -> Column:
        return bind(
            _extract_numbers(value), lambda digits: F.slice(digits, 2, size(digits) - 2)
        )

    def write(self, value: Column, symbols: Column) -> Column:
        payload = concat(F.slice(_extract_numbers(value), 1, 1), symbols)
        check_digit = pmod(-self._luhn(array_append(payload, 0)), 10)
        return _replace_numbers(value, array_append(payload, check_digit))

    @staticmethod
    def _luhn(digits: Column) -> Column:
        terms = transform(reverse(digits), lambda digit, index: digit * (1 + index % 2))
        zero = lit(0).cast("long")
        return (
            aggregate(terms, zero, lambda acc, term: acc + term + floor(term / 10)) % 10
        )


class BankAccount(Format):
    """IBANs that pass the mod-97 check. Letters, including the country code, are preserved.

    The country-specific length is tried first, so a trailing number is not read as part of the IBAN.
    """

    kind = "iban"
    _REGISTERED = "|".join(
        rf"(?<=(?:{countries.replace(' ', '|')})\d\d)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    )
    _ANY_LENGTH = r"(?: ?[A-Z0-9]{4}){2,7}(?:[A-Z0-9]{1,3}| \d[A-Z0-9]{0,2})?"
    pattern = rf"\b[A-Z]{{2}}\d\d(?:{_REGISTERED}|{_ANY_LENGTH})\b"

    def is_valid(self, value: Column) -> Column:
        return self._check_digits(value) == substring(value, 3, 2)

    def symbols(self, value: Column) -> Column:
        return _drop_first(_extract_numbers(value), 2)

    def write(self, value: Column, symbols: Column) -> Column:
        replaced = _replace_numbers(
            value, concat(F.slice(_extract_numbers(value), 1, 2), symbols)
        )
        return bind(replaced, lambda text: overlay(text, self._check_digits(text), 3))

    @staticmethod
    def _check_digits(value: Column) -> Column:
        rotated = concat(substr(value, lit(5)), substring(value, 1, 2), lit("00"))
        chars = regexp_extract_all(rotated, lit("[A-Z0-9]"), 0)
        codes = transform(chars, lambda char: conv(char, 36, 10).cast("int"))

        def update_remainder(remainder: Column, code: Column) -> Column:
            return (remainder * when(code > 9, 100).otherwise(10) + code) % 97

        return format_string("%02d", 98 - aggregate(codes, lit(0), update_remainder))


class Phone(Format):
    """North American and 8- to 15-digit international numbers. The country code is preserved."""

    kind = "phone"
    pattern = _with_boundaries(
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+1(?:[ -]?\d){10}"
        r"|\+[2-9]\d{0,2}(?: ?\(\d{1,4}\))?(?:[ -]?\d){5,13}"
    )

    def is_valid(self, value: Column) -> Column:
        return size(_extract_numbers(value)).between(8, 15)

    def symbols(self, value: Column) -> Column:
        return _drop_first(_extract_numbers(value), self._kept(value))

    def write(self, value: Column, symbols: Column) -> Column:
        country_prefix = F.slice(_extract_numbers(value), 1, self._kept(value))
        return _replace_numbers(value, concat(country_prefix, symbols))

    @staticmethod
    def _kept(value: Column) -> Column:
        """Return the number of leading digits to preserve.

        Country codes 1 and 7 have one digit, and all others have at most three.
        """
        single_digit_case = when(value.rlike(r"^(?:\+[17]|1[.-])"), 1)
        return single_digit_case.when(value.startswith("+"), 3).otherwise(0)


class SocialSecurity(Format):
    """US social security numbers: no part is zero, and the area is below 900 and not 666."""

    kind = "ssn"
    pattern = _with_boundaries(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")

    def symbols(self, value: Column) -> Column:
        area, group, serial = (
            _extract_numbers(value, r"\d+")[index] for index in range(3)
        )
        return array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def radices(self, value: Column) -> Column:
        return lit([898, 99, 9999])

    def write(self, value: Column, symbols: Column) -> Column:
        area, group, serial = (symbols[index] + 1 for index in range(3))
        return format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )


class IPv4Address(Format):
    """IPv4 addresses. The number of digits in each octet is preserved."""

    kind = "ip"
    _PART = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
    pattern = rf"(?<![0-9A-Za-z])(?<![0-9]\.){_PART}(?:\.{_PART}){{3}}(?!\.?[0-9])"

    def symbols(self, value: Column) -> Column:
        octets = _extract_numbers(value, r"\d+")
        return transform(octets, lambda octet: octet - self._pick(octet, 0, 10, 100))

    def radices(self, value: Column) -> Column:
        return transform(
            _extract_numbers(value, r"\d+"),
            lambda octet: self._pick(octet, 10, 90, 156),
        )

    def write(self, value: Column, symbols: Column) -> Column:
        octets = zip_with(
            _extract_numbers(value, r"\d+"),
            symbols,
            lambda octet, symbol: symbol + self._pick(octet, 0, 10, 100),
        )
        return array_join(octets.cast("array<string>"), ".")

    @staticmethod
    def _pick(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )


class Date(Format):
    """Valid calendar dates from 1900 to 2099, in the given date format."""

    kind = "date"
    _FIRST = "1900-01-01"
    # The two centuries have 73,049 days, which is 17 times 4,297.
    _RADICES = (17, 4297)

    def __init__(self, date_format: str, pattern: str) -> None:
        self.layout = date_format
        self.pattern = rf"(?<![0-9A-Za-z])(?<![0-9][./-]){pattern}(?![./-]?[0-9])"

    def is_valid(self, value: Column) -> Column:
        return year(try_to_date(value, self.layout)).between(1900, 2099)

    def symbols(self, value: Column) -> Column:
        day_offset = datediff(try_to_date(value, self.layout), lit(self._FIRST))
        return array(
            floor(day_offset / self._RADICES[1]), day_offset % self._RADICES[1]
        )

    def radices(self, value: Column) -> Column:
        return lit(list(self._RADICES))

    def write(self, value: Column, symbols: Column) -> Column:
        day_offset = (symbols[0] * self._RADICES[1] + symbols[1]).cast("int")
        return F.date_format(date_add(lit(self._FIRST), day_offset), self.layout)


class Email(Format):
    """Email addresses. Local-part digits and Latin letters are replaced within their alphabets."""

    kind = "email"
    _LOCAL = r"[\p{L}\p{N}._%+-]"
    _DOMAIN = r"(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,63}"
    pattern = rf"(?<!{_LOCAL}){_LOCAL}{{1,256}}+@{_DOMAIN}"
    _ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
    _ALPHABETS = (
        string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
        _ACCENTED,
        _ACCENTED.upper(),
    )
    _SIGN = f"[{''.join(_ALPHABETS)}](?=.*@)"

    def symbols(self, value: Column) -> Column:
        return transform(
            self._signs(value), lambda char: instr(self._alphabet(char), char) - 1
        )

    def radices(self, value: Column) -> Column:
        return transform(
            self._signs(value), lambda char: F.length(self._alphabet(char))
        )

    def write(self, value: Column, symbols: Column) -> Column:
        def replace_char(char: Column, symbol: Column) -> Column:
            return substring(self._alphabet(char), symbol.cast("int") + 1, 1)

        chars = zip_with(self._signs(value), symbols, replace_char)
        return interleave(split(value, self._SIGN), chars)

    def _signs(self, value: Column) -> Column:
        return regexp_extract_all(value, lit(self._SIGN), 0)

    def _alphabet(self, char: Column) -> Column:
        return coalesce(*(when(lit(a).contains(char), a) for a in self._ALPHABETS))


_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Order matters: if several formats match a value, the first one that validates it is used.
FORMATS = (
    Email(),
    BankAccount(),
    Card(),
    IPv4Address(),
    SocialSecurity(),
    Phone(),
    Date("yyyy-MM-dd", r"\d{4}-\d\d-\d\d"),
    Date("yyyy/MM/dd", r"\d{4}/\d\d/\d\d"),
    Date("dd.MM.yyyy", r"\d\d\.\d\d\.\d{4}"),
    Date("MM/dd/yyyy", r"\d\d/\d\d/\d{4}"),
    Date("dd/MM/yyyy", r"\d\d/\d\d/\d{4}"),
    Date("MMMM d, yyyy", rf"{_MONTH} [1-9]\d?, \d{{4}}"),
    Date("d MMMM yyyy", rf"[1-9]\d? {_MONTH} \d{{4}}"),
)
