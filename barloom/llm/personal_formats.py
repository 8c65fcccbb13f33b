"""PII formats: detection patterns, validation and format-preserving permutations to other valid values.

A pseudonym preserves the length and punctuation of the original. It depends on the value rather than its formatting,
so a card number with or without spaces, or a date with its fields in a different order, is mapped consistently.
"""

import datetime
import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

from barloom.llm.feistel import FeistelCipher
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_CHAR_ALPHABETS = {
    char: chars for chars in (string.digits, string.ascii_lowercase) for char in chars
}
_HEX_ALPHABETS = {char: chars for chars in (string.digits, "abcdef") for char in chars}
_MONTHS = "january february march april may june july august september october november december".split()
_MONTH_NUMBERS = {
    name: number
    for number, month in enumerate(_MONTHS, 1)
    for name in (month, month[:3])
}
_DATE_ORDINALS = range(
    datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()
)
# Valid IPv4 octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for a US Social Security number.
_SSN_RANGES = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)


def _strip_formatting(text: str) -> str:
    return re.sub("[^0-9A-Za-z]", "", text).lower()


def _restore_formatting(chars: Iterable[str], template: str) -> str:
    """Replace the alphanumeric characters of ``template`` with ``chars``, preserving its case and punctuation."""
    replacements = iter(chars)
    return re.sub(
        "[0-9A-Za-z]",
        lambda match: (
            next(replacements).upper() if match[0].isupper() else next(replacements)
        ),
        template,
    )


def _permute_characters(chars: str, cipher: FeistelCipher, tweak: str) -> str:
    """Permute an alphanumeric string, mapping digits to digits and letters to letters."""
    return "".join(
        cipher.permute_items(chars, [_CHAR_ALPHABETS[char] for char in chars], tweak)
    )


def _permute_email(found: re.Match, cipher: FeistelCipher) -> str:
    local_part = found["name"]
    domain = found["domain"]
    return f"{_restore_formatting(_permute_characters(_strip_formatting(local_part), cipher, f'email {domain.lower()}'), local_part)}@{domain}"


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(char, 36)) for char in account + country + '00')) % 97:02d}"


def _permute_iban(found: re.Match, cipher: FeistelCipher) -> str | None:
    iban = _strip_formatting(found[0])
    country = iban[:2]
    check_digits = iban[2:4]
    account = iban[4:]
    if len(account) < 11 or check_digits != _iban_check_digits(country, account):
        return None
    account = _permute_characters(account, cipher, f"iban {country}")
    return _restore_formatting(
        country + _iban_check_digits(country, account) + account, found[0]
    )


def _luhn_check_digit(digits: str) -> str:
    return str(
        -sum(
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
    )


def _permute_card(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute a Luhn-valid card number, preserving the first digit, which identifies the card network."""
    digits = _strip_formatting(found[0])
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_characters(digits[1:-1], cipher, f"card {digits[0]}")
    return _restore_formatting(payload + _luhn_check_digit(payload), found[0])


def _permute_phone(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute at most the last nine digits, preserving the country code and the first digit of most area codes."""
    digits = _strip_formatting(found[0])
    if not 8 <= len(digits) <= 15:
        return None
    prefix_length = len(digits) - 9 if len(digits) > 9 else 2
    return _restore_formatting(
        digits[:prefix_length]
        + _permute_characters(digits[prefix_length:], cipher, "phone"),
        found[0],
    )


def _permute_number_groups(
    found: re.Match, valid_ranges: list, cipher: FeistelCipher, tweak: str
) -> str | None:
    """Permute the numeric capture groups, or return None if any is outside its valid range."""
    values = [int(part) for part in found.groups()]
    if not all(
        value in valid_range for value, valid_range in zip(values, valid_ranges)
    ):
        return None
    permuted = cipher.permute_items(values, valid_ranges, tweak)
    return _restore_formatting(
        "".join(str(new).zfill(len(old)) for new, old in zip(permuted, found.groups())),
        found[0],
    )


def _permute_ipv4(found: re.Match, cipher: FeistelCipher) -> str | None:
    return _permute_number_groups(
        found, [_OCTET_RANGES[len(octet)] for octet in found.groups()], cipher, "ip"
    )


def _permute_ipv6(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute an IPv6 address, preserving its first group and its zero groups so it compresses the same way."""
    try:
        groups = ipaddress.IPv6Address(found[0]).exploded.split(":")[1:]
    except ValueError:
        return None
    groups = [group.lstrip("0") for group in groups]
    alphabets = [
        _HEX_ALPHABETS[char].lstrip("" if index else "0")
        for group in groups
        for index, char in enumerate(group)
    ]
    digits = iter(cipher.permute_items("".join(groups), alphabets, "ipv6"))
    return re.sub(
        "(:0*)([^:]*)",
        lambda match: match[1] + _restore_formatting(digits, match[2]),
        found[0],
    )


def _permute_ssn(found: re.Match, cipher: FeistelCipher) -> str | None:
    return _permute_number_groups(found, list(_SSN_RANGES), cipher, "ssn")


def _permute_date(found: re.Match, cipher: FeistelCipher) -> str | None:
    """Permute a valid date, cycle-walking until the result fits the original format.

    Some formats, such as a one-digit day or a full month name, fit only some dates. In those cases the same date
    may get a different pseudonym than it does in other formats.
    """
    parts = found.groupdict()
    date_fields = {
        name: _MONTH_NUMBERS.get(part.lower()) or int(part)
        for name, part in parts.items()
    }
    try:
        ordinal = datetime.date(**date_fields).toordinal()
    except ValueError:
        return None
    if ordinal not in _DATE_ORDINALS:
        return None
    while True:
        (ordinal,) = cipher.permute_items([ordinal], [_DATE_ORDINALS], "date")
        permuted_parts = [
            _format_date_part(getattr(datetime.date.fromordinal(ordinal), name), part)
            for name, part in parts.items()
        ]
        if list(map(len, permuted_parts)) == list(map(len, parts.values())):
            pseudonym = _restore_formatting("".join(permuted_parts), found[0])
            if found.re.fullmatch(pseudonym):
                return pseudonym


def _format_date_part(number: int, template: str) -> str:
    if template.isdigit():
        return str(number).zfill(len(template))
    month = _MONTHS[number - 1]
    return month[:3] if len(template) == 3 else month


class PiiFormat(NamedTuple):
    """A PII pattern and its ``permute`` function, which returns a match's pseudonym, or None if it is invalid."""

    kind: str
    pattern: re.Pattern
    permute: Callable[[re.Match, FeistelCipher], str | None]


def _compile_with_boundaries(pattern: str, end: str = r"(?!\w|[.-]\d)") -> re.Pattern:
    """Compile the pattern with boundary checks so it does not match inside a longer word or number."""
    return re.compile(rf"(?<!\w)(?<!\d[.-])(?:{pattern}){end}", re.ASCII)


_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d)"
_DAY = r"(?P<day>\d\d)"
_ANY_MONTH = r"(?P<month>\d\d?)"
_ANY_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>(?i:{'|'.join(_MONTH_NUMBERS)}))"
# Slash-separated dates are parsed month-first, unless the first number can only be a day.
_UNAMBIGUOUS_DAY = r"(?P<day>1[3-9]|[23]\d)"
# Match only globally routable addresses, which also avoids false positives on slices such as 1::2.
_IPV6 = r"(?<![\w:])[23][0-9a-fA-F]{3}(?::[0-9a-fA-F]{0,4}){1,6}:[0-9a-fA-F]{1,4}(?!\w|[:.][0-9a-fA-F])"
_EMAIL = r"(?<![\w.%+-])(?P<name>[\w.%+-]{1,64})@(?P<domain>(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24})"

# When matches overlap, the format listed first takes precedence.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL, re.ASCII), _permute_email),
    PiiFormat(
        "iban",
        _compile_with_boundaries(
            r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)"
        ),
        _permute_iban,
    ),
    PiiFormat(
        "card",
        _compile_with_boundaries(
            r"(?<!\+)(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5}))"
        ),
        _permute_card,
    ),
    PiiFormat(
        "ip",
        _compile_with_boundaries(r"(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})"),
        _permute_ipv4,
    ),
    PiiFormat("ip", re.compile(_IPV6, re.ASCII), _permute_ipv6),
    PiiFormat("ssn", _compile_with_boundaries(r"(\d{3})-(\d\d)-(\d{4})"), _permute_ssn),
    PiiFormat(
        "date",
        _compile_with_boundaries(
            f"{_YEAR}[-/.]{_MONTH}[-/.]{_DAY}", end=r"(?:(?=T\d)|(?!\w|[.-]\d))"
        ),
        _permute_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_ANY_DAY}\.{_ANY_MONTH}\.{_YEAR}"),
        _permute_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_ANY_MONTH}/{_ANY_DAY}/{_YEAR}"),
        _permute_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_UNAMBIGUOUS_DAY}/{_ANY_MONTH}/{_YEAR}"),
        _permute_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_ANY_DAY}[ -]{_MONTH_NAME}[ -]{_YEAR}"),
        _permute_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME}\.? {_ANY_DAY},? {_YEAR}"),
        _permute_date,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
        ),
        _permute_phone,
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(
            r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
        ),
        _permute_phone,
    ),
)
