"""Scalar column expressions.

Everything here compiles to Catalyst expressions, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """SQL ``ROUND``: ties go away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(_col(c), digits)


def rounded_mean(c: Column | str, digits: int) -> Column:
    """Mean of the non-null values rounded half away from zero to ``digits`` places.

    The mean is taken in decimal arithmetic (values read at 6 decimal places),
    so a mean that is exactly a tie, such as 165.425, rounds the same way
    whatever order the partial sums were combined in. Returns a double.
    """
    exact = F.avg(_col(c).try_cast("decimal(30,6)"))
    return F.round(exact, digits).cast("double")


def round_half_up(c: Column | str) -> Column:
    """Whole-number rounding with ties toward +infinity, as a long.

    ``floor(x + 0.5)``: 2.5 -> 3 and -2.5 -> -2, the rounding used when a
    prediction or a percentage is reported as a whole number.
    """
    return F.floor(_col(c) + F.lit(0.5)).cast("bigint")


def strip_outer_space(c: Column | str) -> Column:
    """The value without leading and trailing white space."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def hash_bucket(c: Column | str, seed: int = 42, buckets: int = 100) -> Column:
    """Reproducible bucket of a key: the first 8 hex digits of
    ``md5('<seed>:' || key)`` read as an unsigned integer, modulo ``buckets``.

    It depends only on the key, never on partitioning or row order, so a split
    built on it is a plain filter and survives recomputation.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(c)))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
