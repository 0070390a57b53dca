"""Numeric checks, strict number parsing and deterministic hash sampling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer. Other input, even if only padded, yields null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def is_decimal(text: Column) -> Column:
    """Return whether the text is a decimal number with an optional exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def in_hash_sample(row_id: Column | str, seed: int, fraction: float) -> Column:
    """Return true for approximately ``fraction`` of ids, based on the MD5 of ``<seed>:<id>``.

    For a given seed, membership depends only on the id, so the sample is reproducible across
    partitionings, retries and query engines.
    """
    if not 0 < fraction < 1:
        raise ValueError(f"share must lie between 0 and 1, not {fraction}")
    return F.md5(F.concat(F.lit(f"{seed}:"), row_id)) < f"{int(fraction * 16**8):08x}"
