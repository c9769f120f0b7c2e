"""Table profiling: size, missing values, duplicates, types, distributions.

All measures of one table come from as few passes as possible: one wide
aggregate for per-column counts and moments, one grouping on the whole row
for duplicates (which also yields the null-cell count), and the rank-based
exact quantiles of ``ranking``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.exprs import numeric_columns, percent, string_columns, type_class
from riskframe.operators.ranking import exact_quantiles_wide


def shape(df: DataFrame) -> tuple[int, int]:
    """(rows, columns); runs one count job."""
    return df.count(), len(df.columns)


def type_census(df: DataFrame) -> dict[str, int]:
    """Number of columns per type class (metadata only, no job)."""
    counts = {"string": 0, "float": 0, "integer": 0, "boolean": 0, "other": 0}
    for field in df.schema.fields:
        counts[type_class(field.dataType)] += 1
    return counts


def distinct_row_count(df: DataFrame) -> DataFrame:
    """One row: distinct_rows, with NULL equal to NULL.

    Rows are counted by a hash of their values first. Only rows whose hash
    repeats are compared in full, so a table without repeated rows sends no
    more than its hashes through the shuffle. The hash includes which values
    are NULL, as those are skipped otherwise.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.withColumn("_h", F.xxhash64(*cols, *[c.isNull() for c in cols]))
    counts = hashed.groupBy("_h").agg(F.count("*").alias("_c"))
    repeated = hashed.join(counts.where("_c > 1").select("_h"), "_h", "left_semi").groupBy(*cols).agg(F.count("*"))
    parts = counts.agg(F.count_if(F.col("_c") == 1).alias("_d")).unionByName(repeated.agg(F.count("*").alias("_d")))
    return parts.agg(F.sum("_d").alias("distinct_rows"))


def duplicate_stats(df: DataFrame) -> DataFrame:
    """One row: rows, distinct_rows, null_cells."""
    nulls_in_row = sum((F.col(f"`{c}`").isNull().cast("long") for c in df.columns), F.lit(0).cast("long"))
    return df.agg(F.count("*").alias("rows"), F.coalesce(F.sum(nulls_in_row), F.lit(0)).alias("null_cells")).select(
        "rows", distinct_row_count(df).scalar().alias("distinct_rows"), "null_cells")


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One summary row: rows, cols, missing_pct, duplicate_pct, columns per type."""
    census = type_census(df)
    ncols = len(df.columns)
    stats = duplicate_stats(df)
    return stats.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows"),
        F.lit(ncols).cast("int").alias("cols"),
        percent(F.col("null_cells"), F.col("rows") * F.lit(ncols)).alias("missing_pct"),
        percent(F.col("rows") - F.col("distinct_rows"), F.col("rows")).alias("duplicate_pct"),
        F.lit(census["string"]).cast("int").alias("n_string"),
        F.lit(census["float"]).cast("int").alias("n_float"),
        F.lit(census["integer"]).cast("int").alias("n_integer"),
        F.lit(census["boolean"]).cast("int").alias("n_boolean"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Long form: column_name, rows, missing_count, in one pass over the table."""
    cols = list(columns) if columns is not None else df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[(F.count(F.lit(1)) - F.count(F.col(c))).alias(c) for c in cols])
    return wide.unpivot(["_rows"], cols, "column_name", "missing_count").select(
        "column_name", F.col("_rows").alias("rows"), F.col("missing_count").cast("long").alias("missing_count"))


def missing_report(df: DataFrame) -> DataFrame:
    """column_name, missing_count, fill_pct (100 * filled / rows)."""
    counts = null_counts(df)
    return counts.select("column_name", "missing_count",
                         percent(F.col("rows") - F.col("missing_count"), F.col("rows")).alias("fill_pct"))


def missing_report_with_total(df: DataFrame, total_name: str = "*") -> DataFrame:
    """missing_report plus one row for all cells of the table."""
    counts = null_counts(df)
    ncols = len(df.columns)
    per_col = counts.select("column_name", "missing_count",
                            percent(F.col("rows") - F.col("missing_count"), F.col("rows")).alias("fill_pct"))
    total = counts.groupBy().agg(F.max("rows").alias("rows"), F.sum("missing_count").alias("missing_count"))
    total = total.select(F.lit(total_name).alias("column_name"),
                         F.coalesce(F.col("missing_count"), F.lit(0)).cast("long").alias("missing_count"),
                         percent(F.col("rows") * F.lit(ncols) - F.col("missing_count"),
                                 F.col("rows") * F.lit(ncols)).alias("fill_pct"))
    return per_col.unionByName(total)


def top_missing(df: DataFrame, k: int = 50) -> DataFrame:
    """The k columns with the most nulls: rank_no, column_name, missing_count, missing_pct.

    The ranking window runs over the per-column table, one row per column.
    """
    counts = null_counts(df)
    order = Window.orderBy(F.col("missing_count").desc(), F.col("column_name").asc())
    ranked = counts.withColumn("rank_no", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank_no") <= k).select(
        "rank_no", "column_name", "missing_count",
        percent(F.col("missing_count"), F.col("rows")).alias("missing_pct"))


def nullity_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """pattern ('1' = null, in column order), n, share_pct, n_missing."""
    cols = list(columns)
    pattern = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    with_total = df.select(pattern.alias("pattern")).groupBy("pattern").agg(F.count(F.lit(1)).alias("n"))
    total = Window.partitionBy()
    out = with_total.withColumn("_rows", F.sum("n").over(total))
    return out.select(
        "pattern", F.col("n").cast("long").alias("n"), percent(F.col("n"), F.col("_rows")).alias("share_pct"),
        (F.length("pattern") - F.length(F.regexp_replace("pattern", "1", ""))).cast("int").alias("n_missing"))


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column_name, n_distinct (non-null), has_null, binary (two-code rule)."""
    cols = list(columns) if columns is not None else string_columns(df)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    per_col = per_value.groupBy("column_name").agg(
        F.count("value").cast("long").alias("n_distinct"),
        F.max(F.col("value").isNull()).alias("has_null"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    out = names.join(per_col, "column_name", "left").select(
        "column_name", F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce("has_null", F.lit(False)).alias("has_null"))
    return out.withColumn(
        "binary", (F.col("n_distinct") + F.when(F.col("has_null"), 1).otherwise(0)) <= 2)


def describe(df: DataFrame, columns: Sequence[str] | None = None, group_cols: Sequence[str] = ()) -> DataFrame:
    """column_name (+ groups), n, mean, std (sample), min, q25, q50, q75, max.

    Moments come from one aggregate; quartiles are exact (linear
    interpolation at p*(n-1)); groups with no value give NULL measures.
    """
    groups = list(group_cols)
    cols = list(columns) if columns is not None else numeric_columns(df, exclude=groups)
    narrow = df.select(*groups, *[F.col(c).cast("double").alias(c) for c in cols])
    long = narrow.unpivot(groups, cols, "column_name", "value")
    moments = long.groupBy(*groups, "column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quarts = exact_quantiles_wide(df, cols, [0.25, 0.5, 0.75], groups)
    pivot = quarts.groupBy(*groups, "column_name").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q25"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("q50"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q75"))
    out = moments.join(pivot, [*groups, "column_name"], "left")
    if not groups:
        names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
        out = names.join(out, "column_name", "left").fillna(0, ["n"])
    return out.select(*groups, "column_name", F.col("n").cast("long").alias("n"), "mean", "std", "min",
                      "q25", "q50", "q75", "max")


def approx_distinct(df: DataFrame, rsd: float = 0.015, exact_below: int = 1000) -> DataFrame:
    """column_name, approx_distinct, n_nonnull for every column.

    One pass of HyperLogLog++ sketches; columns whose estimate is small are
    then counted exactly in a second pass over those columns only (one
    grouping of their unpivoted values), so small cardinalities are exact and
    large ones have relative standard error ``rsd`` (0.015 keeps a 5 % error
    bound beyond three standard errors).
    """
    cols = df.columns
    wide = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"a_{i}") for i, c in enumerate(cols)],
                  *[F.count(c).alias(f"n_{i}") for i, c in enumerate(cols)]).first()
    margin = int(exact_below * (1 + 6 * rsd)) + 1
    small = [c for i, c in enumerate(cols) if wide[f"a_{i}"] <= margin]
    exact = {}
    if small:
        long = (df.select(*[F.col(c).cast("string").alias(c) for c in small])
                .unpivot([], small, "column_name", "value").where(F.col("value").isNotNull()))
        per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
        exact = {r["column_name"]: r["n"] for r in
                 per_value.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = []
    for i, c in enumerate(cols):
        e = exact.get(c, 0 if c in small else None)
        est = e if e is not None and e < exact_below else wide[f"a_{i}"]
        rows.append((c, int(est), int(wide[f"n_{i}"])))
    return df.sparkSession.createDataFrame(rows, "column_name string, approx_distinct long, n_nonnull long")


def approx_quartiles(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """column_name, n, q25, q50, q75 from a quantile sketch (rank error n/accuracy).

    Every column has a row; without values n is 0 and the quartiles are NULL.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    narrow = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    long = narrow.unpivot([], cols, "column_name", "value")
    agg = long.groupBy("column_name").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("qs"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    agg = names.join(agg, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return agg.select("column_name", F.col("n").cast("long").alias("n"),
                      F.when(F.col("n") > 0, F.col("qs")[0]).alias("q25"),
                      F.when(F.col("n") > 0, F.col("qs")[1]).alias("q50"),
                      F.when(F.col("n") > 0, F.col("qs")[2]).alias("q75"))


def value_counts(df: DataFrame, column: str, share: bool = True) -> DataFrame:
    """value, n (nulls excluded) and share_pct over the non-null rows."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    out = counts.withColumn("n", F.col("n").cast("long"))
    if share:
        out = out.withColumn("share_pct", percent(F.col("n"), F.sum("n").over(Window.partitionBy())))
    return out
