"""Strict parsing of strings into typed values.

Spark's casts accept whitespace, missing seconds, time zones and exponents. In a transaction record
these indicate a broken export, so each parser first validates the exact format and returns null
for anything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"
BIGINT_PATTERN = r"-?[0-9]{1,18}"


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern, allowing no trailing newline."""
    return text.rlike(rf"\A{pattern}\z")


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` string as a timestamp without a time zone."""
    return F.when(matches_pattern(text, TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` string as a date."""
    return F.when(matches_pattern(text, DATE_PATTERN), text.try_cast("date"))


def parse_amount(text: Column) -> Column:
    """Parse digits with an optional minus sign and an optional fractional part as a double."""
    return F.when(matches_pattern(text, DECIMAL_PATTERN), text.try_cast("double"))


def parse_label(text: Column) -> Column:
    """Parse '0' or '1' as an integer."""
    return F.when(text == "0", 0).when(text == "1", 1)


def is_malformed(text: Column, parsed: Column) -> Column:
    """Return whether the text is non-null but failed to parse."""
    return text.isNotNull() & parsed.isNull()


def parse_status(text: Column, parsed: Column) -> Column:
    """Classify the parse result as 'ok', 'missing' or 'malformed'."""
    return (
        F.when(text.isNull(), "missing")
        .when(parsed.isNull(), "malformed")
        .otherwise("ok")
    )


def raise_if_malformed(text: Column, parsed: Column, field: str) -> Column:
    """Return the parsed value, or fail the job with the field name and raw text if malformed."""
    error_message = F.concat(F.lit(f"Malformed {field}: '"), text, F.lit("'"))
    return F.when(is_malformed(text, parsed), F.raise_error(error_message)).otherwise(
        parsed
    )
