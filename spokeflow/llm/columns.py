"""Column expressions shared by the corpus operators."""

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace. Null text yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hash_bucket(num_buckets: int, *keys: Column | str) -> Column:
    """Hash the keys into one of ``num_buckets`` buckets."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a non-empty constant array, passed as a string so any length takes one JVM call."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<long>")


def quoted(names: Iterable[str]) -> list[Column]:
    """Return quoted column references, so names may contain dots or backticks."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    nested_df = df.select(F.struct("*").alias("old"), struct_col.alias("new"))
    retained_cols = df.drop(*nested_df.schema["new"].dataType.names).columns
    return nested_df.select(
        *(F.col("old")[name].alias(name) for name in retained_cols), "new.*"
    )
