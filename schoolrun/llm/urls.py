"""Allow or block URLs by host and path rules, using only built-in Spark functions."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
)

from schoolrun.llm.corpus import stored, sanitize_text, unpack_rows
from schoolrun.llm.prefix_sweep import join_all_prefixes, join_longest_prefix

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Safe as a key delimiter because it cannot appear in a host or path.
_SEPARATOR = "#"


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of ``(verdict, host, path)`` tuples."""
    rule_structs = (struct(*map(lit, rule)) for rule in rules)
    rule_array = array(*rule_structs).cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def apply_url_rules(
    pages_df: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

    ``rules_df`` has ``host``, ``path`` and ``verdict`` columns and may be as large as ``pages_df``.
    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule takes precedence; ties go to the longer host, then to a block verdict. Rules with
    a null host or verdict are ignored, and a null path matches all paths. Unmatched URLs get the
    ``default`` verdict.

    The host is parsed after the first ``://``, with ASCII letters lowercased and any port retained.
    A URL that is null or has no ``://`` gets an empty host and path.
    """
    parsed_df = pages_df.select(
        struct("*").alias("row"),
        _lowercase_host(
            regexp_extract(sanitize_text("url"), _HOST_PATH_PATTERN, 1)
        ).alias("host"),
        regexp_extract(sanitize_text("url"), _HOST_PATH_PATTERN, 2).alias("path"),
    )
    verdicts_df = _resolve_rules(
        stored(parsed_df.select("host", "path").distinct()), _normalize_rules(rules_df)
    )
    return unpack_rows(
        parsed_df.join(stored(verdicts_df), ["host", "path"], "left"),
        host=col("host"),
        path=col("path"),
        rule=col("rule"),
        verdict=coalesce("verdict", lit(default)),
    )


def _normalize_rules(rules_df: DataFrame) -> DataFrame:
    host = _lowercase_host(sanitize_text("host"))
    path = sanitize_text("path")
    reversed_host = _reverse_host(host)
    return stored(
        rules_df.filter(col("verdict").isNotNull() & (host != ""))
        .filter(~concat(host, path).contains(_SEPARATOR))
        .groupBy(
            reversed_host.alias("site"),
            concat_ws(_SEPARATOR, reversed_host, path).alias("prefix"),
            concat(host, path).alias("rule"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )


def _resolve_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the highest-precedence rule for each host and path that matches any rule.

    Subdomains and paths are separate hierarchies, so two prefix joins are needed. The first finds
    every rule host that matches a URL. The second finds the longest matching path for each host.
    """
    host_prefixes_df = rules_df.select(col("site").alias("prefix")).distinct()
    max_depth = rules_df.agg(count_distinct(regexp_count("site", lit(r"\.")))).first()[
        0
    ]
    host_keys_df = urls_df.withColumn(
        "key", concat_ws(_SEPARATOR, _reverse_host(col("host")), "path")
    )
    path_keys_df = join_all_prefixes(
        host_keys_df, host_prefixes_df, max(max_depth, 1)
    ).select(
        "host", "path", concat_ws(_SEPARATOR, "prefix", "path", "host").alias("key")
    )
    matched_df = join_longest_prefix(
        stored(path_keys_df), rules_df.select("prefix")
    ).join(rules_df, "prefix")
    best_match = F.max(struct(length("rule"), length("site"), "rule", "verdict"))
    agg_exprs = best_match.rule.alias("rule"), best_match.verdict.alias("verdict")
    return matched_df.groupBy("host", "path").agg(*agg_exprs)


def _lowercase_host(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _reverse_host(host: Column) -> Column:
    """``www.example.com`` as ``com.example.www.``, which makes a domain its subdomains' prefix."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))
