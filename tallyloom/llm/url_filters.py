"""URL allowlists and blocklists, matched by hash prefix using only built-in Spark expressions.

Each URL is expanded into lookup expressions that a rule could match: a host suffix followed by a path prefix.
These are equi-joined to the rules on a SHA-256 prefix, and matches are confirmed against the full digest. The
cost per URL depends on the number of distinct rule shapes (host label count and path length), not on the
number of rules.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    count,
    equal_null,
    explode_outer,
    expr,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
)

from tallyloom.functions.text import null_to_empty
from tallyloom.llm.joins import salted_lookup_join
from tallyloom.llm.words import lower_ascii
from tallyloom.operators.skew import fits_broadcast

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(verdict, host, path)`` tuples. Load large rule sets from files instead."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def _count_host_labels(host: str) -> Column:
    return size(split(host, r"\."))


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(null_to_empty("url"), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return urls.withColumns({"host": lower_ascii(host), "path": path})


def _with_hashes(
    df: DataFrame, input_col: str, digest_col: str, prefix_bytes: int
) -> DataFrame:
    hashed = df.withColumn(digest_col, unhex(sha2(input_col, 256)))
    return hashed.withColumn("prefix", substring(digest_col, 1, prefix_bytes))


def _get_valid_rules(rules: DataFrame) -> DataFrame:
    """Normalize and deduplicate the rules, dropping those with an invalid verdict, host or path."""
    normalized = rules.select(
        "verdict",
        lower_ascii("host").alias("host"),
        null_to_empty("path").alias("path"),
    )
    is_well_formed = col("host").rlike(r"\A[^/]+\z") & col("path").rlike(r"\A(/|\z)")
    return normalized.filter(
        col("verdict").isin(ALLOW, BLOCK) & is_well_formed
    ).distinct()


def _url_lookup_expressions(rules: DataFrame) -> Column:
    """Build a URL's host suffix and path prefix combinations, one per rule shape (label count and path length).

    The number of shapes is bounded by the longest host and the longest path in the rules.
    """
    shapes = (
        rules.select(_count_host_labels("host"), length("path")).distinct().collect()
    )
    shape_array = expr(
        f"array({', '.join(f'struct({labels}, {chars})' for labels, chars in sorted(shapes))})"
    )
    applicable_shapes = F.filter(
        shape_array.cast("array<struct<labels: int, chars: int>>"),
        lambda shape: (shape.labels <= col("labels")) & (shape.chars <= col("chars")),
    )
    return transform(
        applicable_shapes,
        lambda shape: concat(
            call_function("substring_index", col("host"), lit("."), -shape.labels),
            left("path", shape.chars),
        ),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return each ``page_id`` and ``url`` with its ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches its host and
    all subdomains when the URL's path starts with the rule's path. The longest rule takes precedence; ties go
    to block rules, then to the longer host. URLs that match no rule get the ``default`` verdict. A null rule
    path is treated as empty, and rules with no host or an unknown verdict are ignored.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Long URLs are not
    truncated. Rows are deduplicated by id and URL, with their count in ``rows``. A null id is treated as a
    regular value. Other columns are ignored, and empty input returns no rows.
    """
    rules = _get_valid_rules(rules)
    rule_lookup = rules.select(
        concat("host", "path").alias("rule"), length("host").alias("depth"), "verdict"
    )
    urls = _with_host_and_path(
        pages.groupBy("page_id", "url").agg(count("*").alias("rows"))
    )
    urls = urls.withColumns(
        {"labels": _count_host_labels("host"), "chars": length("path")}
    )
    probes = urls.select(
        "page_id",
        "url",
        "rows",
        explode_outer(_url_lookup_expressions(rules)).alias("expression"),
    )
    candidates = salted_lookup_join(
        _with_hashes(probes, "expression", "digest", prefix_bytes),
        _with_hashes(rule_lookup, "rule", "rule_digest", prefix_bytes),
        "prefix",
        spread_by=["page_id", "url"],
    )
    precedence = struct(
        length("rule"), col("verdict") == BLOCK, "depth", "rule", "verdict"
    )
    confirmed_match = when(col("digest") == col("rule_digest"), precedence)
    best_match = F.max(confirmed_match).alias("best")
    row_count = F.max("rows").alias("rows")
    resolved = _with_host_and_path(
        candidates.groupBy("page_id", "url").agg(best_match, row_count)
    )
    verdict = coalesce("best.verdict", lit(default))
    return resolved.select(
        "page_id", "url", "host", "path", "best.rule", verdict.alias("verdict"), "rows"
    )


def drop_blocked_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows that ``apply_url_rules`` allows, keeping duplicates and all columns regardless of name."""
    blocked = (
        apply_url_rules(pages, rules, default)
        .filter(col("verdict") == BLOCK)
        .select("page_id", "url")
    )
    blocked = broadcast(blocked) if fits_broadcast(blocked) else blocked
    join_condition = equal_null("pages.page_id", "blocked.page_id") & equal_null(
        "pages.url", "blocked.url"
    )
    return pages.alias("pages").join(
        blocked.alias("blocked"), join_condition, "left_anti"
    )
