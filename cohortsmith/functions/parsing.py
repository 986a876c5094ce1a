"""Parsers for values that the exports store as text: lists, dates and product ids.

Malformed input returns null, or raises an error with ``strict=True``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# from_json accepts trailing text, null items and unquoted items, so also validate with a regex.
_WHITESPACE = r"[ \t\r\n]*+"
_QUOTED = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_INTEGER_LIST = rf"\A{_WHITESPACE}\[[-0-9, \t\r\n]*+\]{_WHITESPACE}\z"
_STRING_LIST = rf"\A{_WHITESPACE}\[{_WHITESPACE}(?:{_QUOTED}{_WHITESPACE}(?:,{_WHITESPACE}{_QUOTED}{_WHITESPACE})*+)?+\]{_WHITESPACE}\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?"

# Fast path for the app's usual list formats. Matching text is guaranteed to be well-formed.
_PLAIN_ID_LIST = r"\A\[[1-9][0-9]{0,17}+(?:, ?+[1-9][0-9]{0,17}+)*+\]\z"
_PLAIN_DATE_LIST = rf"""\A\[(?:(['"]){_DATE}\1(?:, ?+\1{_DATE}\1)*+)?+\]\z"""

MAX_AMOUNT_DIGITS = 9


def require_parsed(parsed: Column, text: Column, expected: str) -> Column:
    """Return ``parsed``, raising an error if it is null for a non-null ``text``."""
    message = F.concat(F.lit(f"Expected {expected} but found: "), text.cast("string"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(message)))


def id_list(text: Column, strict: bool = False) -> Column:
    """Parse a JSON array of 64-bit integers."""
    parsed = F.when(text.rlike(_INTEGER_LIST), F.from_json(text, "array<bigint>"))
    return require_parsed(parsed, text, "a list of ids") if strict else parsed


def string_list(text: Column, strict: bool = False) -> Column:
    """Parse a JSON array of single- or double-quoted strings."""
    parsed = F.when(text.rlike(_STRING_LIST), F.from_json(text, "array<string>"))
    return require_parsed(parsed, text, "a list of strings") if strict else parsed


def id_count(text: Column) -> Column:
    """Count the items in an id list, including duplicates."""
    comma_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(",")))
    return (
        F.when(text == "[]", 0)
        .when(text.rlike(_PLAIN_ID_LIST), comma_count + 1)
        .otherwise(F.array_size(id_list(text)))
        .cast("long")
    )


def iso_date(text: Column, strict: bool = False) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    parsed = F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))
    return require_parsed(parsed, text, "a date") if strict else parsed


def iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds, or a date as midnight.

    The format is validated first because Spark's cast accepts truncated input such as ``2023``.
    """
    return F.when(
        text.rlike(rf"\A{_DATE}(?:{_TIME})?\z"), text.try_cast("timestamp_ntz")
    )


def date_list(text: Column, strict: bool = False) -> Column:
    """Parse a list of dates. Invalid dates become null items unless ``strict`` is set."""
    validated = F.transform(
        string_list(text, strict), lambda item: iso_date(item, strict)
    )
    fast_path = F.regexp_extract_all(text, F.lit("[0-9-]{10}"), 0).try_cast(
        "array<date>"
    )
    return (
        validated
        if strict
        else F.when(text.rlike(_PLAIN_DATE_LIST), fast_path).otherwise(validated)
    )


def product_amount(product: Column, strict: bool = False) -> Column:
    """Extract the first integer from a product id, e.g. 777 from ``heart.777``."""
    digits = F.regexp_extract(
        product, rf"\A[^0-9]*+([0-9]{{1,{MAX_AMOUNT_DIGITS}}})(?![0-9])", 1
    )
    parsed = F.nullif(digits, F.lit("")).cast("long")
    return (
        require_parsed(parsed, product, "a product id with an amount")
        if strict
        else parsed
    )
