"""Parsers for the broker's raw strings, which may be padded, signed or malformed.

Every parser returns null for invalid input, so one bad value never fails a job.
"""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    substring,
    when,
)

ColumnOrName = Column | str

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_SPACE = r"\p{IsWhite_Space}"
_DIGITS = "[0-9]{1,18}"
_DECIMAL = rf"{_DIGITS}(?:\.[0-9]+)?"

# Regexes for valid calendar dates: days 1 to 28, days 29 and 30, day 31, and 29 February in leap years.
_MONTH_AND_DAY = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_MULTIPLE_OF_FOUR = "(?:[02468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9][0-9](?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_DATE = f"(?!0000)(?:[0-9]{{4}}(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})0229)"
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"


def _full_match(value: ColumnOrName, pattern: str) -> Column:
    return rlike(value, lit(rf"\A{pattern}\z"))


def trimmed(value: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, preserving nulls.

    The cost grows with the set of trim characters, so ASCII text, the common case, uses the smaller ASCII set.
    """
    is_ascii = length(value) == octet_length(value)
    return btrim(value, when(is_ascii, string.whitespace).otherwise(WHITE_SPACE))


def text(value: ColumnOrName) -> Column:
    """Return the trimmed text, replacing null with an empty string."""
    return coalesce(trimmed(value), lit(""))


def nonblank(value: ColumnOrName) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return nullif(trimmed(value), lit(""))


def is_blank(value: ColumnOrName) -> Column:
    """Check whether the value is null, empty or only whitespace."""
    return coalesce(_full_match(value, f"{_SPACE}*+"), lit(True))


def equals_trimmed(value: ColumnOrName, expected: str) -> Column:
    """Check whether the value equals ``expected``, ignoring padding. False for null, and cheaper than trimming."""
    return _full_match(value, f"{_SPACE}*+{re.escape(expected)}{_SPACE}*+").eqNullSafe(
        True
    )


def remove_whitespace(value: ColumnOrName) -> Column:
    """Remove all leading, trailing and internal whitespace."""
    return regexp_replace(value, f"{_SPACE}+", "")


def _parse_number(
    value: ColumnOrName, digits_pattern: str, data_type: str, many_signs: bool = False
) -> Column:
    """Cast the value to ``data_type`` if it matches an optional sign and ``digits_pattern``, ignoring padding.

    A cast already handles ASCII padding and a single sign. Trimming costs more than the match and cast combined,
    so only the rare values with non-ASCII padding or multiple signs (allowed by ``many_signs``) are trimmed.
    """
    raw = col(value) if isinstance(value, str) else value
    sign_pattern, trim_chars = (
        (r"\+*+-*+", f"{WHITE_SPACE}+-") if many_signs else ("[+-]?", WHITE_SPACE)
    )
    is_castable = _full_match(raw, rf"\s*+[+-]?{digits_pattern}\s*+")
    is_castable_after_trim = _full_match(
        raw, f"{_SPACE}*+{sign_pattern}{digits_pattern}{_SPACE}*+"
    )
    return (
        when(is_castable, raw)
        .when(is_castable_after_trim, btrim(raw, lit(trim_chars)))
        .cast(data_type)
    )


def integer(value: ColumnOrName) -> Column:
    """Parse an optional sign and up to 18 ASCII digits as a signed bigint."""
    return _parse_number(value, _DIGITS, "long")


def number(value: ColumnOrName) -> Column:
    """Parse a number with an optional fractional part as a signed double."""
    return _parse_number(value, _DECIMAL, "double")


def magnitude(value: ColumnOrName) -> Column:
    """Parse an integer's absolute value. The sign on a raw price marks a rise or fall, not a negative price."""
    return F.abs(integer(value))


def nonzero_magnitude(value: ColumnOrName) -> Column:
    """Parse like ``magnitude``, but return null for zero, the feed's sentinel for a missing value."""
    return F.abs(_parse_number(value, f"(?=0*+[1-9]){_DIGITS}", "long"))


def unsigned_integer(value: ColumnOrName) -> Column:
    """Parse a bigint after stripping any leading ``+`` signs and then any leading ``-`` signs."""
    return F.abs(_parse_number(value, _DIGITS, "long", many_signs=True))


def unsigned_number(value: ColumnOrName) -> Column:
    """Parse like ``unsigned_integer``, but allow a fractional part and return a double."""
    return F.abs(_parse_number(value, _DECIMAL, "double", many_signs=True))


def blank_as_zero(value: ColumnOrName, parsed: Column) -> Column:
    """Return ``parsed``, defaulting to 0 where the raw value is blank. A null result indicates malformed input."""
    return coalesce(parsed, when(is_blank(value), 0))


def is_valid_date(value: ColumnOrName) -> Column:
    """Check whether the text is a valid calendar date in exactly yyyyMMdd format. Padding is rejected."""
    return _full_match(value, _DATE).eqNullSafe(True)


def is_real_time(value: ColumnOrName) -> Column:
    """Check whether the text is a valid timestamp in exactly yyyyMMddHHmmss format."""
    return _full_match(value, _DATE + _TIME_OF_DAY).eqNullSafe(True)


def real_date(value: ColumnOrName) -> Column:
    """Parse a yyyyMMdd date, returning null for values that ``is_valid_date`` rejects."""
    parts = substring(value, 1, 4), substring(value, 5, 2), substring(value, 7, 2)
    return when(_full_match(value, _DATE), concat_ws("-", *parts).try_cast("date"))


def size_or_zero(items: ColumnOrName) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return coalesce(array_size(items), lit(0))
