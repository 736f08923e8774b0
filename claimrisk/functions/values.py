"""SQL expressions for handling missing values, dates and amounts."""

import re
from collections.abc import Iterable, Sequence

from claimrisk.functions.sql import literal, literal_list

# Null markers that spreadsheet and dataframe tools write to text exports.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Dates outside this range are sentinel values, such as 9999-12-31.
MIN_DATE = "1678-01-01"
MAX_DATE = "2261-12-31"
ISO_DATE_FORMATS = ("yyyy-MM-dd",)
_SECONDS_PER_DAY = 86_400

# Enough decimal places to format the smallest double without scientific notation.
_DOUBLE_DECIMAL_PLACES = 340


def null_if_missing(value: str, data_type: str = "string") -> str:
    """Replace missing-value markers or NaN in ``value`` with null, depending on its SQL ``data_type``."""
    if data_type == "string":
        return f"if({value} IN ({literal_list(MISSING_MARKERS)}), NULL, {value})"
    if data_type in ("float", "double"):
        return f"if(isnan({value}), NULL, {value})"
    return value


def parse_iso_date(text: str) -> str:
    """Parse ``text`` as a strict yyyy-MM-dd date, returning null if it is invalid or out of range.

    A plain cast is too lenient: it also accepts padded text, single-digit months and days, and timestamps. Checking
    the length, the two hyphens and the last byte rejects all of these at a fraction of the cost of a regex match.
    """
    fifth_byte, eighth_byte, last_byte = (
        f"substr(binary({text}), {position}, 1)" for position in (5, 8, 10)
    )
    checks = (
        f"octet_length({text}) = 10",
        f"{text} >= '{MIN_DATE}' AND {text} <= '{MAX_DATE}'",
        f"{fifth_byte} = binary('-') AND {eighth_byte} = binary('-')",
        f"{last_byte} >= binary('0') AND {last_byte} <= binary('9')",
    )
    return f"if({' AND '.join(checks)}, try_cast({text} AS date), NULL)"


def parse_epoch_seconds(text: str, formats: Sequence[str] = ISO_DATE_FORMATS) -> str:
    """Parse ``text`` to epoch seconds using the first matching Spark datetime format, or null if none matches.

    The whole string must match, with ASCII digits and exact numeric field widths. No time zone conversion is applied.
    """
    patterns = [formats] if isinstance(formats, str) else formats
    return f"coalesce({', '.join(_parse_with_format(text, pattern) for pattern in patterns)})"


def _parse_with_format(text: str, pattern: str) -> str:
    if pattern in ISO_DATE_FORMATS:
        return f"unix_date({parse_iso_date(text)}) * {_SECONDS_PER_DAY}L"
    format_regex = re.sub(r"'[^']*'|(.)\1*", _datetime_field_regex, pattern)
    validated_text = (
        f"if({text} RLIKE {literal(rf'\A{format_regex}\z')}, {text} || ' Z', NULL)"
    )
    timestamp = f"try_to_timestamp({validated_text}, {literal(pattern + ' X')})"
    in_range = f"{timestamp} BETWEEN TIMESTAMP_LTZ '{MIN_DATE} 00:00:00Z' AND TIMESTAMP_LTZ '{MAX_DATE} 23:59:59Z'"
    return f"if({in_range}, unix_seconds({timestamp}), NULL)"


def _datetime_field_regex(field: re.Match) -> str:
    if field[0] in ("yyyy", "yy", "MM", "dd", "HH", "mm", "ss"):
        return rf"\d{{{len(field[0])}}}"
    return ".+?" if field[0].isalpha() else re.escape(field[0].strip("'"))


def days_between(
    start_text: str, end_text: str, formats: Sequence[str] = ISO_DATE_FORMATS
) -> str:
    """Return elapsed days, rounded down: negative if the end precedes the start, null if either date is invalid."""
    return f"floor(({parse_epoch_seconds(end_text, formats)} - {parse_epoch_seconds(start_text, formats)}) / {_SECONDS_PER_DAY})"


def month_end(day: str) -> str:
    """Return the last day of the calendar month containing ``day``."""
    return f"last_day({day})"


def quarter_end(day: str) -> str:
    """Return the last day of the calendar quarter containing ``day``."""
    return f"last_day(add_months(trunc({day}, 'QUARTER'), 2))"


def count_non_null(columns: Iterable[str]) -> str:
    """Count the non-null values across ``columns`` in each row, including duplicates."""
    return (
        "bigint("
        + " + ".join(["0", *(f"int({column} IS NOT NULL)" for column in columns)])
        + ")"
    )


def parse_amount(text: str) -> str:
    """Parse a plain decimal string as a double. Other formats, such as '1,250' and '1e3', return null."""
    return rf"if({text} RLIKE r'^-?\d+(\.\d+)?\z', double({text}), NULL)"


def format_plain_decimal(number: str) -> str:
    """Format a double without scientific notation so that it round-trips exactly through ``parse_amount``."""
    fixed_point = (
        f"format_number({number}, '0.' || repeat('#', {_DOUBLE_DECIMAL_PLACES}))"
    )
    return f"if({number} = 0 OR abs({number}) >= 1e-3 AND abs({number}) < 1e7, string({number}), {fixed_point})"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def most_frequent(value: str, count: str, bits: int = 32) -> str:
    """Aggregate a histogram to its mode: the non-null value with the highest count, taking the smallest on ties.

    A single numeric ordering key preserves hash aggregation and codegen, which a struct key would not. Values must
    fit in ``bits`` bits. For up to 20 bits, the key is a bigint and supports counts of up to eight trillion.
    """
    return (
        f"max_by({value}, {count} * {2**bits}{'L' if bits <= 20 else 'BD'} - {value})"
    )
