"""Strict parsers from strings to typed values. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clubstats.functions.text import empty_to_null
from clubstats.model import MONEY

# Day 0 of spreadsheet date serials.
SERIAL_EPOCH = "1899-12-30"

# Charsets that Spark can decode and whose line boundaries can be found without decoding.
CHARSETS = ("UTF-8", "ISO-8859-1", "US-ASCII")

# Contents of a quoted CSV field. Possessive quantifiers prevent backtracking, so any field length is safe.
QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_id(text: Column) -> Column:
    """Parse an ID of 1 to 18 digits as a long."""
    return F.when(_is_full_match(text, "[0-9]{1,18}"), text.try_cast("long"))


def parse_date(text: Column, serials_allowed: Column) -> Column:
    """Parse a valid ``dd/MM/yyyy`` date or, where allowed, a spreadsheet serial of up to five digits."""
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    serial_date = F.date_add(F.to_date(F.lit(SERIAL_EPOCH)), text.try_cast("int"))
    parsed_date = F.when(
        _is_full_match(text, "[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"),
        iso_text.try_cast("date"),
    )
    return parsed_date.when(
        serials_allowed & _is_full_match(text, "[0-9]{1,5}"), serial_date
    )


def parse_money(text: Column) -> Column:
    """Parse a monetary amount, rounding half away from zero to cents.

    Accepts an optional minus sign, up to 15 integer digits and any number of decimal places.
    """
    # Decimal places after the third cannot affect the rounding.
    truncated = F.regexp_extract(
        text, r"\A(-?[0-9]{1,15}(?:\z|\.[0-9]{1,3}))[0-9]*\z", 1
    )
    return truncated.try_cast(MONEY)


def _normalize_charset(charset: Column) -> Column:
    return F.upper(F.coalesce(charset, F.lit("UTF-8")))


def is_known_charset(charset: Column) -> Column:
    """Check whether ``decode_text`` supports the charset. Null is treated as UTF-8."""
    return _normalize_charset(charset).isin(*CHARSETS)


def decode_text(content: Column, charset: Column) -> Column:
    """Decode bytes, replacing invalid sequences with U+FFFD. Return null for an unsupported charset."""
    return F.when(
        _normalize_charset(charset) == "ISO-8859-1", F.decode(content, "ISO-8859-1")
    ).when(is_known_charset(charset), F.make_valid_utf8(content.cast("string")))


def split_csv(line: Column, sep: Column) -> Column:
    """Split a CSV line into unquoted fields. ``sep`` must be a punctuation character.

    Unlike ``from_csv``, this takes the separator from a column and preserves the actual field count.
    """
    escaped_sep = F.concat(F.lit("\\"), sep)
    field_pattern = F.concat(
        escaped_sep,
        F.lit(f'((?:"{QUOTED_TEXT_PATTERN}"?)?+[^'),
        escaped_sep,
        F.lit("]*+)"),
    )

    def unquote(text: Column) -> Column:
        body, suffix = (
            F.regexp_extract(text, f'(?s)"({QUOTED_TEXT_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            text.startswith('"'),
            F.concat(F.replace(body, F.lit('""'), F.lit('"')), suffix),
        ).otherwise(text)

    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(sep, line), field_pattern, 1), unquote
    )
    return F.when(line.contains('"'), unquoted_fields).otherwise(
        F.split(line, escaped_sep)
    )


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return empty_to_null(F.trim(text))
