"""DuckDB equivalents of the raw text parsers, used by the SQL queries that validate job output."""

_SPACE = r"[\t-\r \x{85}\p{Z}]"


def trim_whitespace(value: str) -> str:
    return f"regexp_replace({value}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def text(value: str) -> str:
    return f"coalesce({trim_whitespace(value)}, '')"


def null_if_blank(value: str) -> str:
    return f"nullif({trim_whitespace(value)}, '')"


def cast_if_matches(value: str, pattern: str, data_type: str) -> str:
    """Build SQL that casts the value to ``data_type`` if it fully matches the pattern, and yields null otherwise."""
    return f"(CASE WHEN regexp_full_match({value}, '{pattern}') THEN TRY_CAST({value} AS {data_type}) END)"


def integer(value: str) -> str:
    return cast_if_matches(trim_whitespace(value), "[+-]?[0-9]{1,18}", "BIGINT")


def number(value: str) -> str:
    return cast_if_matches(
        trim_whitespace(value), r"[+-]?[0-9]{1,18}(\.[0-9]+)?", "DOUBLE"
    )


def parse_amount(value: str) -> str:
    """Build SQL that yields 0 for a blank, the absolute value for an integer, and null otherwise."""
    return f"(CASE WHEN {text(value)} = '' THEN 0 ELSE abs({integer(value)}) END)"


def _parse_strict_datetime(value: str, num_digits: int, fmt: str) -> str:
    format_check = (
        f"regexp_full_match({value}, '[0-9]{{{num_digits}}}') AND {value} >= '0001'"
    )
    return (
        f"(CASE WHEN {format_check} AND strftime(try_strptime({value}, '{fmt}'), '{fmt}') = {value} "
        + (f"THEN try_strptime({value}, '{fmt}') END)")
    )


def real_date(value: str) -> str:
    return f"CAST({_parse_strict_datetime(value, 8, '%Y%m%d')} AS DATE)"


def parse_timestamp(value: str) -> str:
    return _parse_strict_datetime(value, 14, "%Y%m%d%H%M%S")


def tick_field(fid: int) -> str:
    return f"list_filter(tick_fields, lambda entry: entry.fid = {fid})[1].val"
