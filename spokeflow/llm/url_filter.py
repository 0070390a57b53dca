"""URL allowlist and blocklist filtering by host and path, using a Bloom filter cascade.

A URL generates one candidate key per combination of parent domain, path prefix and verdict. The
first filter stores the rule keys. The second stores the first's false positives among the corpus's
keys, the third the rule keys that pass the second, and so on until no false positives remain. For
any key in that corpus, the first filter to reject it then determines membership exactly. This takes
a few bits per rule key and a column expression, so pages are neither joined nor shuffled.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.columns import (
    ascii_lower,
    hash_bucket,
    let,
    long_array,
    null_to_empty,
)
from spokeflow.llm.steps import CheckpointManager
from spokeflow.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"
KEYS_PER_CASCADE = 4_000_000
MIN_HASH_FUNCTIONS = 3


@dataclass(frozen=True)
class BloomFilter:
    """One level of a cascade. The level number seeds its hash functions."""

    level: int
    hashes: int
    words: list[int]

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, level: int, num_hashes: int
    ) -> "BloomFilter":
        """Build a filter of ``num_keys`` keys with a false positive rate near ``2 ** -num_hashes``."""
        bloom = cls(
            level, num_hashes, [0] * math.ceil(num_keys * num_hashes / math.log(2) / 64)
        )
        bits = keys.select(F.explode(bloom._bits(F.col("key"))).alias("bit"))
        words = bits.groupBy(F.expr("bit div 64")).agg(
            F.expr("bit_or(shiftleft(1L, bit % 64))")
        )
        for index, word in words.collect():
            bloom.words[index] = word
        return bloom

    def passes(self, key: Column) -> Column:
        words = long_array(self.words)
        return F.forall(
            self._bits(key),
            lambda bit: F.getbit(words[F.shiftright(bit, 6)], bit % 64) == 1,
        )

    def _bits(self, key: Column) -> Column:
        num_bits = 64 * len(self.words)
        level = F.lit(self.level)
        return F.array(
            *(hash_bucket(num_bits, level, F.lit(i), key) for i in range(self.hashes))
        )


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade for exact membership tests over a fixed universe of keys."""

    levels: list[BloomFilter]

    @classmethod
    def of(cls, members: DataFrame, non_members: DataFrame) -> "Cascade":
        """Build a cascade from two disjoint DataFrames of distinct ``key`` values."""
        levels = []
        included = members
        excluded = non_members
        with CheckpointManager() as checkpoints:
            while num_keys := included.count():
                # Size the first filter to give about as many false positives as it has keys.
                non_member_ratio = (
                    1 if levels else max(non_members.count() / num_keys, 1)
                )
                num_hashes = max(MIN_HASH_FUNCTIONS, round(math.log2(non_member_ratio)))
                levels.append(
                    BloomFilter.of(included, num_keys, len(levels), num_hashes)
                )
                included, excluded = (
                    checkpoints.save(excluded.filter(levels[-1].passes(F.col("key")))),
                    included,
                )
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test a key from the universe: it is a member if it passes an odd number of levels."""
        is_member = F.lit(len(self.levels) % 2 == 1)
        for bloom in reversed(self.levels):
            is_member = F.when(bloom.passes(key), is_member).otherwise(
                bloom.level % 2 == 1
            )
        return is_member


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, after the first ``://`` and up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, after the host and up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small number of ``(verdict, host, path)`` rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return (
        spark.range(0, 1, 1, 1).select(F.inline(rows)).toDF("verdict", "host", "path")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's. The longest rule takes precedence; ties go to
    the longer host, then to ``block``. With no match, the rule is null and the verdict ``default``.

    A URL that is null or has no ``://`` gets an empty host and path. A null rule path is treated as
    empty, and rules without a host or a known verdict are ignored. Rows are evaluated independently,
    so duplicates are preserved and empty input produces empty output. The new columns overwrite
    existing columns with the same names.

    Each cascade is sent to every executor, so it is limited to about ``keys_per_cascade`` rules, a
    few megabytes. If more rules match the corpus, they are applied in multiple passes.
    """
    rules = rules.select(
        "verdict",
        ascii_lower(F.col("host")).alias("host"),
        null_to_empty("path").alias("path"),
    ).filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != ""))
    host_depths, path_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()
    candidates = _candidate_rules(
        sorted(host_depths) or [1], sorted(path_lengths) or [0]
    )
    annotated = pages.drop("host", "path", "rule", "verdict").select(
        F.struct("*").alias("page"),
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    annotated = annotated.withColumn("fitting", F.array())

    with CheckpointManager() as checkpoints:
        candidate_keys = annotated.select(F.explode(candidates).alias("key")).distinct()
        rule_keys = rules.select(
            _precedence_key(*map(F.col, rules.columns)).alias("key")
        ).distinct()
        universe = checkpoints.save(
            candidate_keys.join(
                rule_keys.withColumn("listed", F.lit(True)), "key", "left"
            )
        )
        num_passes = (
            math.ceil(universe.filter("listed").count() / keys_per_cascade) or 1
        )
        for pass_index in range(num_passes):
            keys = universe.filter(hash_bucket(num_passes, "key") == pass_index)
            cascade = Cascade.of(keys.filter("listed"), keys.filter("listed IS NULL"))
            pass_candidates = F.filter(
                candidates, lambda key: hash_bucket(num_passes, key) == pass_index
            )
            annotated = materialize(annotated) if pass_index else annotated
            matching_rules = F.concat(
                "fitting", F.filter(pass_candidates, cascade.contains)
            )
            annotated = annotated.withColumn("fitting", matching_rules)

    return annotated.withColumn("best", F.array_max("fitting")).select(
        *("page.*", "host", "path"),
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def _precedence_key(verdict: Column, host: Column, path: Column) -> Column:
    """Encode a rule as a struct that sorts in order of increasing precedence."""
    return F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        verdict.alias("verdict"),
        host.alias("host"),
        path.alias("path"),
    )


def _candidate_rules(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Generate every rule key with the given host depths and path lengths that would match a row."""
    domains = F.transform(
        long_array(host_depths),
        lambda depth: F.call_function(
            "substring_index", "host", F.lit("."), -depth.cast("int")
        ),
    )
    path_prefixes = F.transform(
        long_array(path_lengths), lambda length: F.left("path", length.cast("int"))
    )

    def build_domain_keys(domain: Column, paths: Column) -> Column:
        verdicts = F.lit(ALLOW), F.lit(BLOCK)
        keys = F.transform(
            paths,
            lambda path: F.array(*(_precedence_key(v, domain, path) for v in verdicts)),
        )
        return F.flatten(keys)

    return let(
        F.array_distinct(path_prefixes),
        lambda paths: F.flatten(
            F.transform(
                F.array_distinct(domains), lambda d: build_domain_keys(d, paths)
            )
        ),
    )
