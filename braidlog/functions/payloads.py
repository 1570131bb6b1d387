"""Strict payload parsers that return null unless the bytes exactly match the expected format."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_utf8(data: Column) -> Column:
    """Decode the payload as UTF-8, returning null if it is invalid."""
    return F.try_validate_utf8(data.cast("string"))


def parse_integer(data: Column, integer_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits, returning null on invalid input or overflow."""
    text = data.cast("string")
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(integer_type))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase a keyword's ASCII letters; unlike ``upper``, never map other letters to ASCII."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
