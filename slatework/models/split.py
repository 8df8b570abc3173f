"""Deterministic train / hold-out assignment."""

from pyspark.sql import functions as F


def holdout_flag(key, percent: int = 20):
    """True for about ``percent`` % of keys, the same on every run and node."""
    return F.pmod(F.xxhash64(key), F.lit(100)) < percent
