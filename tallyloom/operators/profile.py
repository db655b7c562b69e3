"""Profile a table against an outcome. Rows are aggregated before they are shuffled."""

from collections.abc import Mapping, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tallyloom.functions import ColumnOrName, as_column, all_not_null
from tallyloom.functions.categories import Bins, cut
from tallyloom.functions.numbers import (
    divide_half_even,
    finite_or_null,
    format_money,
    percent,
    integer_divide,
)
from tallyloom.operators.columns import stack
from tallyloom.operators.joins import lookup_join
from tallyloom.operators.quantiles import (
    QUARTILES,
    compute_order_statistics,
    compute_quantiles,
)
from tallyloom.session import create_constant_table

# Columns or expressions to group by, keyed by output name.
Factors = Mapping[str, ColumnOrName]
# Ordered values to report, keyed by factor name. Not every factor needs an entry.
Labels = Mapping[str, Sequence[str]]


def _cast_factors_to_string(factors: Factors) -> list[Column]:
    return [
        as_column(value).cast("string").alias(name) for name, value in factors.items()
    ]


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the name (``label``), null count (``n``) and null percentage (``pct``) of each column with nulls."""
    null_counts = [count_if(isnull(name)).alias(name) for name in df.columns]
    return (
        df.agg(count("*").alias("_rows"), *null_counts)
        .unpivot("_rows", df.columns, "label", "n")
        .filter(col("n") > 0)
        .select("label", "n", percent("n", "_rows").alias("pct"))
    )


def summarize_kpis(
    df: DataFrame, outcome: Column, measures: Sequence[str]
) -> DataFrame:
    """Return one row of ``rows``, ``hits``, ``misses``, and ``<measure>_n`` and ``_mean`` over finite values."""
    aggs = {"rows": count("*"), "hits": count_if(outcome), "misses": count_if(~outcome)}
    for name in measures:
        aggs |= {
            f"{name}_n": count(finite_or_null(name)),
            f"{name}_mean": avg(finite_or_null(name)),
        }
    return df.agg(*(expr.alias(name) for name, expr in aggs.items()))


def compute_rates_by_factor(
    df: DataFrame, factors: Factors, outcome: ColumnOrName, labels: Labels | None = None
) -> DataFrame:
    """Aggregate the outcome by each non-null value of each factor, in a single scan.

    Returns ``factor``, ``label``, ``n`` (row count), ``hits`` (the sum of the outcome) and ``rate`` (its mean,
    ignoring nulls). A factor in ``labels`` gets exactly the listed labels, including those with no rows, and
    ``label_order`` numbers them from 1.
    """
    rates = (
        df.select(
            *_cast_factors_to_string(factors),
            as_column(outcome).cast("bigint").alias("_outcome"),
        )
        .unpivot("_outcome", list(factors), "factor", "label")
        .filter(isnotnull("label"))
        .groupBy("factor", "label")
        .agg(
            count("*").alias("n"),
            F.sum("_outcome").alias("hits"),
            avg("_outcome").alias("rate"),
        )
    )
    rates = rates.fillna(0, ["hits"])
    return reindex_labels(rates, labels) if labels else rates


def reindex_labels(rates: DataFrame, labels: Labels) -> DataFrame:
    """Reindex the given factors in ``compute_rates_by_factor`` output to ``labels``, adding ``label_order``."""
    label_rows = [
        (name, *entry)
        for name, values in labels.items()
        for entry in enumerate(values, start=1)
    ]
    labels_df = create_constant_table(
        rates.sparkSession, label_rows, "factor string, label_order int, label string"
    )
    is_included = isnotnull("label_order") | ~col("factor").isin(*labels)
    return (
        rates.join(labels_df, ["factor", "label"], "full")
        .filter(is_included)
        .fillna(0, ["n", "hits"])
    )


def value_counts(
    df: DataFrame, factors: Factors, labels: Labels | None = None
) -> DataFrame:
    """Return the count ``n`` of each non-null value of each factor, in the ``compute_rates_by_factor`` format."""
    return compute_rates_by_factor(df, factors, lit(None), labels).drop("hits", "rate")


def compute_binned_rates(
    df: DataFrame, value_col: str, schemes: Mapping[str, Bins], outcome: ColumnOrName
) -> DataFrame:
    """Apply ``compute_rates_by_factor`` to one or more binning schemes of a column, keeping empty bins."""
    factors = {name: cut(value_col, bins) for name, bins in schemes.items()}
    return compute_rates_by_factor(
        df, factors, outcome, {name: bins.labels for name, bins in schemes.items()}
    )


def compute_class_histogram(
    df: DataFrame, value_col: str, bins: Bins, classes: Mapping[str, Column]
) -> DataFrame:
    """Return the row count ``n`` per bin and class, with the class name in ``factor``. Empty bins are kept."""
    binned = df.withColumn("_bin", cut(value_col, bins))
    factors = {
        name: when(condition, col("_bin")) for name, condition in classes.items()
    }
    return value_counts(binned, factors, dict.fromkeys(classes, bins.labels))


def factor_ranking(
    df: DataFrame, factors: Factors, outcome: Column, top_n: int
) -> DataFrame:
    """Compute the outcome rate of every factor value and rank them with ``select_top_rates``."""
    return select_top_rates(
        compute_rates_by_factor(df, factors, outcome), list(factors), top_n
    )


def select_top_rates(rates: DataFrame, factors: Sequence[str], top_n: int) -> DataFrame:
    """Return the ``top_n`` factor values by ``pct``, the outcome rate to one decimal, ranked in ``place``.

    Ties on the rounded rate are broken by factor order, then by value. The limit is applied first, so only
    ``top_n`` rows reach the ranking window.
    """
    sort_keys = [
        desc("pct"),
        array_position(lit(list(factors)), col("factor")),
        "label",
    ]
    return (
        rates.filter(col("factor").isin(*factors))
        .withColumn("pct", divide_half_even(col("hits") * 1000, col("n")) / 10)
        .orderBy(*sort_keys)
        .limit(top_n)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("place"),
            "factor",
            "label",
            "n",
            "pct",
        )
    )


def count_factor_pairs(df: DataFrame, factors: Factors, outcome: Column) -> DataFrame:
    """Return ``n`` and ``hits`` for each co-occurring pair of values from different factors.

    Rows are pre-aggregated by distinct combination of values, so only those combinations are exploded.
    """
    factor_pairs = [
        {"factor_a": lit(a), "value_a": col(a), "factor_b": lit(b), "value_b": col(b)}
        for a, b in combinations(factors, 2)
    ]
    return (
        df.groupBy(*_cast_factors_to_string(factors))
        .agg(count("*").alias("n"), count_if(outcome).alias("hits"))
        .select(stack(factor_pairs), "n", "hits")
        .filter(all_not_null(["value_a", "value_b"]))
        .groupBy("factor_a", "value_a", "factor_b", "value_b")
        .agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
    )


def pivot_rates(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    values: Sequence[str],
    outcome_col: str,
) -> DataFrame:
    """Pivot non-null outcomes to a count ``<value>_n`` and mean ``<value>_pct`` per non-null ``index_col``."""
    aggs = []
    for value in values:
        cell_outcome = when(col(pivot_col) == value, col(outcome_col))
        aggs += [
            count(cell_outcome).alias(f"{value}_n"),
            (avg(cell_outcome) * 100).alias(f"{value}_pct"),
        ]
    return df.filter(isnotnull(index_col)).groupBy(index_col).agg(*aggs)


def compute_box_stats(df: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Compute exact quartiles per group, with whiskers at 1.5 times the IQR, clamped to the min and max."""
    stats = compute_quantiles(
        df, value_col, keys, {"lowest": 0.0, **QUARTILES, "highest": 1.0}
    )
    whisker_length = (col("q3") - col("q1")) * 1.5
    whisker_low = greatest("lowest", col("q1") - whisker_length).alias("whisker_low")
    whisker_high = least("highest", col("q3") + whisker_length).alias("whisker_high")
    return stats.select(*keys, "n", whisker_low, *QUARTILES, whisker_high)


def _moments_by_null_pattern(
    df: DataFrame, columns: Sequence[str], pairs: Mapping[int, tuple[str, str]]
) -> DataFrame:
    """Compute ``n``, ``cov`` and both columns' moments per null pattern and non-null column pair (``cell``).

    Rows with the same null pattern contribute to the same pairs, so each row is aggregated once, not per pair.
    """
    values = df.select(
        *(finite_or_null(name).cast("double").alias(name) for name in columns)
    )
    agg_funcs = {"mean": avg, "var": var_pop, "low": F.min, "high": F.max}
    column_stats = (
        struct(*(func(name).alias(stat) for stat, func in agg_funcs.items()))
        for name in columns
    )
    covariances = (var_pop(x) if x == y else covar_pop(x, y) for x, y in pairs.values())
    pairs_sql = ", ".join(
        f"struct({cell}, {columns.index(x)}, {columns.index(y)})"
        for cell, (x, y) in pairs.items()
    )
    return (
        values.groupBy(*map(isnull, columns))
        .agg(
            count("*").alias("n"),
            array(*column_stats).alias("own"),
            array(*covariances).alias("shared"),
        )
        .selectExpr("n", "own", "shared", f"inline(array({pairs_sql})) AS (cell, x, y)")
        .selectExpr("n", "cell", "shared[cell] AS cov", "own[x] AS a", "own[y] AS b")
        .filter(all_not_null(["a.mean", "b.mean"]))
    )


def compute_corr_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` to two decimals for each column pair ``x``, ``y``, over the ``n`` rows with both.

    ``r`` is null where either column is constant. This is detected from the min and max, because a variance
    merged across many tasks may come out slightly above 0.
    """
    upper_triangle = dict(enumerate(combinations_with_replacement(columns, 2)))
    n = col("n")
    cell_window = Window.partitionBy("cell")
    means = {side: col(f"{side}.mean") for side in "ab"}
    offsets = {
        f"off_{side}": mean
        - F.sum(n * mean).over(cell_window) / F.sum(n).over(cell_window)
        for side, mean in means.items()
    }

    def pool_comoment(moment_col: str, left: str, right: str) -> Column:
        return F.sum(n * (col(moment_col) + col(f"off_{left}") * col(f"off_{right}")))

    denominator = sqrt(pool_comoment("a.var", "a", "a")) * sqrt(
        pool_comoment("b.var", "b", "b")
    )
    r = try_divide(pool_comoment("cov", "a", "b"), denominator)
    both_vary = (F.min("a.low") < F.max("a.high")) & (F.min("b.low") < F.max("b.high"))
    correlations = (
        _moments_by_null_pattern(df, columns, upper_triangle)
        .withColumns(offsets)
        .groupBy("cell")
        .agg(
            F.sum(n).alias("n"),
            when(both_vary, F.round(finite_or_null(r), 2)).alias("r"),
        )
    )
    symmetric_pairs = [
        (cell, *names)
        for cell, pair in upper_triangle.items()
        for names in {pair, pair[::-1]}
    ]
    matrix = create_constant_table(
        df.sparkSession, symmetric_pairs, "cell int, x string, y string"
    )
    return matrix.join(correlations, "cell", "left").select(
        "x", "y", zeroifnull("n").alias("n"), "r"
    )


def summarize_outcomes(
    df: DataFrame,
    value_col: str,
    keys: Sequence[str],
    failed: Column,
    percentiles: Sequence[int] = (5, 50, 95),
) -> DataFrame:
    """Compute ``n``, ``mean``, ``worst``, ``best``, ``failed_share`` and percentiles of finite values per key.

    Percentile ``p`` is exactly the value at zero-based rank ``p * n // 100``, without interpolation.
    """

    def percentile_ranks(n: Column) -> dict[str, Column]:
        return {f"p{p}": integer_divide(n * p, lit(100)) for p in percentiles}

    finite_df = df.filter(isnotnull(finite_or_null(value_col)))
    summary = finite_df.groupBy(*keys).agg(
        count("*").alias("n"),
        avg(value_col).alias("mean"),
        F.min(value_col).alias("worst"),
        F.max(value_col).alias("best"),
        avg(failed.cast("int")).alias("failed_share"),
    )
    return lookup_join(
        summary,
        compute_order_statistics(finite_df, value_col, keys, percentile_ranks).drop(
            "n"
        ),
        keys,
        match_nulls=True,
    )


def preview_rows(
    df: DataFrame, order_col: str, columns: Sequence[str], num_rows: int
) -> DataFrame:
    """Return the first rows by ``order_col``, with ``columns`` as strings and doubles rounded to two decimals."""
    double_cols = {name for name, dtype in df.dtypes if dtype == "double"}
    formatted = {
        name: format_money(name) if name in double_cols else name for name in columns
    }
    return (
        df.orderBy(order_col)
        .limit(num_rows)
        .select(order_col, *_cast_factors_to_string(formatted))
    )
