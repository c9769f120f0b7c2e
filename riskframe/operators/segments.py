"""Default rates by segment and by bin.

A segment report is one grouping per column, ``count(*)`` and the count of
defaults per value, followed by arithmetic on a handful of rows; the table
totals come from the same scan through a global sum over the grouped rows.
Several columns are reported in one job by unpivoting the category columns
into (column_name, value) pairs before the grouping.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.exprs import percent, rate_or_zero


def _is_default(target: str) -> Column:
    return (F.col(target) == 1).cast("long")


def segment_rates(df: DataFrame, columns: Sequence[str], target: str = "TARGET") -> DataFrame:
    """Per (column_name, value) of non-null values: n, n_default and the five measures.

    share_of_rows = 100 n / all rows; share_of_nonnull = 100 n / non-null rows of
    the column; default_rate = 100 n_default / n; defaults_of_all_rows =
    100 n_default / all rows; share_of_defaults = 100 n_default / all defaults
    (0 when there are none).
    """
    cols = list(columns)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols], _is_default(target).alias("_d")) \
        .unpivot(["_d"], cols, "column_name", "value")
    grouped = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("_d"), F.lit(0)).alias("n_default"))
    per_col = Window.partitionBy("column_name")
    out = (grouped
           .withColumn("_rows", F.sum("n").over(per_col))
           .withColumn("_defaults", F.sum("n_default").over(per_col))
           .withColumn("_nonnull", F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).over(per_col)))
    return out.where(F.col("value").isNotNull()).select(
        "column_name", "value",
        F.col("n").cast("long").alias("n"), F.col("n_default").cast("long").alias("n_default"),
        percent("n", "_rows").alias("share_of_rows"),
        percent("n", "_nonnull").alias("share_of_nonnull"),
        percent("n_default", "n").alias("default_rate"),
        percent("n_default", "_rows").alias("defaults_of_all_rows"),
        rate_or_zero("n_default", "_defaults").alias("share_of_defaults"))


def segment_report(df: DataFrame, column: str, target: str = "TARGET",
                   domain: Sequence[str] | None = None, nonnull_denominators: bool = False,
                   weight_col: str | None = None) -> DataFrame:
    """Rates for one column: column, n, n_default, default_rate, share_of_rows, share_of_defaults.

    With ``domain`` every listed value gets a row (count 0 when absent) and
    values outside it are left out of the rows but kept in the totals. With
    ``nonnull_denominators`` the shares are over rows whose value is non-null.
    With ``weight_col`` each input row stands for that many rows (pre-counted input).
    """
    w = F.col(weight_col) if weight_col else F.lit(1)
    grouped = df.groupBy(F.col(column).alias("value")).agg(
        F.coalesce(F.sum(w), F.lit(0)).alias("n"),
        F.coalesce(F.sum(w * _is_default(target)), F.lit(0)).alias("n_default"))
    everything = Window.partitionBy()
    scope = F.col("value").isNotNull() if nonnull_denominators else F.lit(True)
    grouped = (grouped
               .withColumn("_rows", F.sum(F.when(scope, F.col("n"))).over(everything))
               .withColumn("_defaults", F.sum(F.when(scope, F.col("n_default"))).over(everything)))
    if domain is not None:
        spark = df.sparkSession
        dom = spark.createDataFrame([(v, i) for i, v in enumerate(domain)], "value string, _order int")
        rows_total = grouped.agg(F.max("_rows")).scalar()
        defaults_total = grouped.agg(F.max("_defaults")).scalar()
        body = dom.join(grouped.select("value", "n", "n_default"), "value", "left")
        body = body.select("value", F.coalesce("n", F.lit(0)).alias("n"),
                           F.coalesce("n_default", F.lit(0)).alias("n_default"),
                           F.coalesce(rows_total, F.lit(0)).alias("_rows"),
                           F.coalesce(defaults_total, F.lit(0)).alias("_defaults"))
    else:
        body = grouped.where(F.col("value").isNotNull())
    return body.select(
        F.col("value").alias(column),
        F.col("n").cast("long").alias("n"), F.col("n_default").cast("long").alias("n_default"),
        rate_or_zero("n_default", "n").alias("default_rate"),
        percent("n", "_rows").alias("share_of_rows"),
        rate_or_zero("n_default", "_defaults").alias("share_of_defaults"))


def flag_rates(df: DataFrame, flag: Column, name: str, target: str = "TARGET") -> DataFrame:
    """Rows split by a boolean flag: n, n_default, default_rate_pct, share_pct."""
    grouped = df.groupBy(flag.alias(name)).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(_is_default(target)), F.lit(0)).alias("n_default"))
    out = grouped.withColumn("_rows", F.sum("n").over(Window.partitionBy()))
    return out.select(name, F.col("n").cast("long").alias("n"), F.col("n_default").cast("long").alias("n_default"),
                      percent("n_default", "n").alias("default_rate_pct"), percent("n", "_rows").alias("share_pct"))


def right_closed_bin(x: Column, lo: float, width: float, n_bins: int) -> Column:
    """Bin number 1..n for lo < x <= lo + n*width (right-closed), else NULL."""
    b = F.ceil((x - F.lit(lo)) / F.lit(width)).cast("int")
    return F.when((x > F.lit(lo)) & (x <= F.lit(lo + n_bins * width)), F.greatest(b, F.lit(1)))


def rate_by_bin(df: DataFrame, value: Column, lo: float, width: float, n_bins: int,
                target: str = "TARGET") -> DataFrame:
    """bin_no, label '(lo, hi]', n, default_rate (mean target), mean_value; all bins kept."""
    binned = df.select(right_closed_bin(value, lo, width, n_bins).alias("bin_no"),
                       value.alias("_v"), F.col(target).cast("double").alias("_t"))
    stats = binned.where(F.col("bin_no").isNotNull()).groupBy("bin_no").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_t").alias("default_rate"), F.avg("_v").alias("mean_value"))
    spark = df.sparkSession
    bins = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin_no"))
    lo_edge = F.lit(lo) + (F.col("bin_no") - 1).cast("double") * F.lit(width)
    hi_edge = F.lit(lo) + F.col("bin_no").cast("double") * F.lit(width)
    label = F.format_string("(%.1f, %.1f]", lo_edge, hi_edge)
    return bins.join(stats, "bin_no", "left").select(
        "bin_no", label.alias("label"), F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "default_rate", "mean_value")


def equal_width_histogram(df: DataFrame, value: Column, n_bins: int) -> DataFrame:
    """bin_no 1..n, bin_lo, bin_hi, n over [min, max]; the maximum falls in the last bin.

    One aggregate gives min and max, a second one counts per bin; empty bins
    are filled from the bin range.
    """
    vals = df.select(value.cast("double").alias("_x")).where(F.col("_x").isNotNull())
    lo = vals.agg(F.min("_x")).scalar()
    hi = vals.agg(F.max("_x")).scalar()
    width = (hi - lo) / F.lit(float(n_bins))
    raw = F.floor(F.try_divide(F.col("_x") - lo, width)).cast("int") + 1
    bin_no = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(n_bins)))
    counted = vals.select(bin_no.alias("bin_no")).groupBy("bin_no").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    bins = spark.range(1, n_bins + 1).select(F.col("id").cast("int").alias("bin_no"))
    return bins.join(counted, "bin_no", "left").select(
        "bin_no",
        (lo + (F.col("bin_no") - 1).cast("double") * width).alias("bin_lo"),
        F.when(F.col("bin_no") == n_bins, hi)
         .otherwise(lo + F.col("bin_no").cast("double") * width).alias("bin_hi"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))
