"""Column expressions used across operators; all are built-in Spark functions."""

from tabfit.functions.columns import (
    hash_bucket,
    round_half_away,
    round_half_up,
    rounded_mean,
    strip_outer_space,
    utc_date,
)

__all__ = ["hash_bucket", "round_half_away", "round_half_up", "rounded_mean", "strip_outer_space", "utc_date"]
