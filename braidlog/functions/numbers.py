"""Exact arithmetic on numbers that exceed the precision of Spark's numeric types.

Sequence numbers have up to 129 digits and hash keys 39, while DECIMAL holds 38. Both are therefore
encoded as strings whose byte order matches their numeric order: sequence numbers as *sort keys*
(the digit count, then the digits) and hash keys as 32 hexadecimal digits, the format that ``md5``
already returns.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_KEY_COUNT = 2**128

_LENGTH_PREFIX_WIDTH = 6


def to_sort_key(digits: Column | str) -> Column:
    """Encode ``digits`` as a string that sorts in numeric order, ignoring leading zeros."""
    stripped = F.coalesce(
        F.when(F.startswith(digits, F.lit("0")), F.regexp_replace(digits, "^0+", "")),
        digits,
    )
    return F.concat(
        F.lpad(F.octet_length(stripped).cast("string"), _LENGTH_PREFIX_WIDTH, "0"),
        stripped,
    )


def sort_key_after(digits: Column | str) -> Column:
    """Return a string strictly between the sort keys of ``digits`` and the next number."""
    return F.concat(to_sort_key(digits), F.lit("+"))


def sort_key_to_digits(key: Column | str) -> Column:
    """Decode a sort key into a decimal string."""
    digits = F.substr(key, F.lit(_LENGTH_PREFIX_WIDTH + 1))
    return F.when(F.octet_length(key) == _LENGTH_PREFIX_WIDTH, "0").otherwise(digits)


def hash_key_to_hex(digits: Column | str) -> Column:
    """Convert a decimal hash key to 32 lowercase hexadecimal digits."""
    # The key divided by 16 fits DECIMAL(38), and 10^4 = 16 * 625 makes it cheap to compute.
    padded = F.lpad(digits, 39, "0")
    low_digits = F.substring(padded, 36, 4).cast("long")
    quotient = _substring_to_decimal(padded, 1, 35) * 625 + F.shiftright(low_digits, 4)
    word_base = F.lit(Decimal(2**64))
    hex_key = F.concat(
        F.lpad(F.hex(F.call_function("div", quotient, word_base)), 15, "0"),
        F.lpad(F.conv((quotient % word_base).cast("string"), 10, 16), 16, "0"),
        F.hex(low_digits % 16),
    )
    return F.translate(hex_key, "ABCDEF", "abcdef")


def hash_key_to_digits(hex_key: Column | str) -> Column:
    """Convert a hash key of 32 hexadecimal digits to a decimal string."""
    high, low = (
        F.conv(F.substring(hex_key, start, 16), 16, 10).cast("decimal(20,0)")
        for start in (1, 17)
    )
    # Long multiplication of the high half by 2^64, ten decimal digits at a time.
    base_high, base_low = divmod(2**64, 10**10)
    lower = F.lpad((high * base_low + low).cast("string"), 31, "0")
    upper = high * base_high + _substring_to_decimal(lower, 1, 21)
    return _strip_leading_zeros(
        F.concat(upper.cast("string"), F.substring(lower, 22, 10))
    )


def shift_hash_key(digits: Column | str, delta: int) -> Column:
    """Add a small, possibly negative ``delta`` to a decimal hash key."""
    padded = F.lpad(digits, 40, "0")
    # Adding 10^20 keeps the lower half positive; its first digit is then the carry plus one.
    lower = F.lpad(
        (_substring_to_decimal(padded, 21, 20) + Decimal(10**20 + delta)).cast(
            "string"
        ),
        21,
        "0",
    )
    upper = (
        _substring_to_decimal(padded, 1, 20) + _substring_to_decimal(lower, 1, 1) - 1
    )
    return _strip_leading_zeros(
        F.concat(upper.cast("string"), F.substring(lower, 2, 20))
    )


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding down, without converting to floating point."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def _substring_to_decimal(text: Column, start: int, width: int) -> Column:
    return F.substring(text, start, width).cast(f"decimal({width},0)")


def _strip_leading_zeros(digits: Column) -> Column:
    return F.regexp_replace(F.concat(F.lit("0"), digits), "^0+(?=[0-9])", "")
