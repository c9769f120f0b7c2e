"""Order-based operators without a single-task window.

A global window (``Window.orderBy(x)`` with no partition) moves every row into
one task. The operators here instead range-partition the rows, count each
partition, and add the counts of the earlier partitions as an offset, so that
positions, average ranks and exact quantiles are computed by all tasks in
parallel. The range-partitioned rows are checkpointed once, so the
partition a row belongs to is fixed. The only small table is the per-partition count table, whose size is
bounded by the number of partitions times the number of groups a partition
spans.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.session import checkpoint_dir


def _partitions(df: DataFrame) -> int:
    spark = df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def cumulative_before(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
                      weight_col: str | None = None, out_col: str = "_before",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of weights of the rows ordered before each row
    within its group (0 for the first). Order columns must be unique within a
    group for the result to be deterministic.
    """
    groups = list(group_cols)
    order = list(order_cols)
    parts = num_partitions or _partitions(df)
    weight = F.col(weight_col) if weight_col else F.lit(1)
    tagged = (df.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in groups + order])
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_w", weight.cast("long")))
    # The partition id is read twice below (partition totals and positions
    # inside a partition); a reliable checkpoint fixes the assignment so both
    # reads agree even if a stage is recomputed after an executor loss.
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    totals = tagged.groupBy("_pid", *groups).agg(F.sum("_w").alias("_tot"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *groups,
                            F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_off"))
    local_w = (Window.partitionBy("_pid", *groups).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    local = tagged.withColumn("_local", F.coalesce(F.sum("_w").over(local_w), F.lit(0)))
    joined = local.join(offsets, ["_pid", *groups], "inner")
    return (joined.withColumn(out_col, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_w", "_off", "_local"))


def row_positions(df: DataFrame, order_cols: Sequence[str], out_col: str = "pos") -> DataFrame:
    """0-based position of every row in the global order of ``order_cols``."""
    return cumulative_before(df, [], order_cols, None, out_col)


def value_counts_ranked(df: DataFrame, group_cols: Sequence[str], value_col: str,
                        weight_col: str | None = None) -> DataFrame:
    """Distinct non-null values per group with their count and position.

    Columns: groups, value, ``cnt``, ``_before`` (rows with a smaller value),
    ``avg_rank`` (1-based average rank of the tied rows). With ``weight_col``
    each input row stands for that many rows (pre-counted input).
    """
    groups = list(group_cols)
    weight = F.sum(F.col(weight_col)) if weight_col else F.count(F.lit(1))
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*groups, value_col).agg(weight.cast("long").alias("cnt")))
    ranked = cumulative_before(counts, groups, [value_col], "cnt")
    return ranked.withColumn("avg_rank", F.col("_before") + (F.col("cnt") + F.lit(1)) / F.lit(2.0))


# Accuracy of the approximate quantiles that bracket a position, and the margin that covers it.
_ACCURACY, _MARGIN = 10_000, 0.00025
# Groups up to this many values are searched as a whole.
_SMALL_GROUP = 100_000
# Rows of a lookup table that may be broadcast.
_MAX_BROADCAST_ROWS = 10_000


def values_at(df: DataFrame, group_cols: Sequence[str], value_col: str,
              wanted: Sequence[tuple[float, Column]]) -> DataFrame:
    """groups, ``_n``, ``which``, ``value``: non-null values at given places of each group's sorted order.

    Each wanted place is its approximate share of the order (0 to 1) and its
    exact 0-based position, an expression of the group's size ``_n``.
    ``which`` is its place in ``wanted``.

    Nothing is sorted but the values near each position: approximate
    quantiles bracket it, the rows below are counted, and only the distinct
    values inside the bracket are put in order. Two scans, and no shuffle of
    the rows.
    """
    groups = list(group_cols)
    rows = df.select(*groups, F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    ends = [min(1.0, max(0.0, share + side)) for share, _ in wanted for side in (-_MARGIN, _MARGIN)]
    sizes = rows.groupBy(*groups).agg(F.count("*").alias("_n"),
                                      F.percentile_approx("_v", ends, _ACCURACY).alias("_ends"))
    large = F.col("_n") > _SMALL_GROUP
    # the approximation works in doubles, which round large integers: step outwards by what they lose
    whole = isinstance(rows.schema["_v"].dataType, T.LongType)

    def end(i: int, widen: Callable[[Column, Column], Column]) -> Column:
        value = F.col("_ends")[i]
        return F.when(large, widen(value, F.shiftright(F.abs(value), 50) + F.lit(1)) if whole else value)

    places = F.inline(F.array(*[
        F.struct(F.lit(i).alias("which"), position.cast("long").alias("_at"),
                 end(2 * i, F.try_subtract).alias("_low"), end(2 * i + 1, F.try_add).alias("_high"))
        for i, (_, position) in enumerate(wanted)]))
    checkpoint_dir(df.sparkSession)
    brackets = sizes.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_n", places).checkpoint()
    lookup = F.broadcast(brackets) if brackets.count() <= _MAX_BROADCAST_ROWS else brackets
    near = F.col("_high").isNull() | (F.col("_v") <= F.col("_high"))
    for i, g in enumerate(groups):
        near = near & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    inside = F.when(F.col("_low").isNull() | (F.col("_v") >= F.col("_low")), F.col("_v"))
    # what lies below the bracket becomes one NULL entry, which comes first
    counts = rows.join(lookup, near).groupBy(*groups, "_n", "which", "_at", inside.alias("value")).agg(
        F.count("*").alias("_rows"))
    order = Window.partitionBy(*groups, "which").orderBy(F.col("value").asc_nulls_first())
    up_to = F.sum("_rows").over(order)
    return (counts.withColumn("_up_to", up_to)
            .where((F.col("_at") < F.col("_up_to")) & (F.col("_at") >= F.col("_up_to") - F.col("_rows")))
            .select(*groups, "_n", "which", "value"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For n non-null values per group, the p-quantile is read at 0-based
    position p*(n-1) of the sorted values. Returns groups, ``p``, ``q``.
    """
    groups = list(group_cols)
    last = F.col("_n") - F.lit(1)
    wanted = [(p, F.least(F.floor(F.lit(float(p)) * last) + F.lit(step), last)) for p in probs for step in (0, 1)]
    found = values_at(df, groups, value_col, wanted)
    p = F.element_at(F.array(*[F.lit(float(x)) for x in probs]), F.floor(F.col("which") / 2).cast("int") + 1)
    sides = [F.max(F.when(F.col("which") % 2 == step, F.col("value").cast("double"))).alias(name)
             for step, name in ((0, "_vlo"), (1, "_vhi"))]
    picked = found.withColumn("p", p).groupBy(*groups, "p").agg(*sides, F.first("_n").alias("_n"))
    share = F.col("p") * last - F.floor(F.col("p") * last)
    return picked.select(*groups, "p", (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * share).alias("q"))


# Size of a quantile sketch, and the share of ranks on each side of a median that covers the sketch's error (0.003).
_SKETCH_SIZE, _SKETCH_MARGIN = 1024, 0.005


def medians_without_fold(df: DataFrame, columns: Sequence[str], fold_col: str, folds: Sequence[int]) -> DataFrame:
    """held_out, column_name, ``q``: exact median of each column over the rows of all folds but ``held_out``.

    NULLs don't count, and a column without other values has no row. One scan
    makes a quantile sketch per fold and column; the sketches of the other
    folds merge into a bracket around each median. A second scan counts the
    values below the brackets and the distinct values inside, per fold, so
    only those few are put in order. A column whose bracket misses a median
    is counted again without one.
    """
    cols, kinds = list(columns), dict(df.dtypes)
    rows = df.select(F.col(fold_col).cast("int").alias("_fold"),
                     *[c if kinds[c] == "double" else F.col(c).cast("double").alias(c) for c in cols])
    values = rows.unpivot(["_fold"], cols, "column_name", "value").where("value IS NOT NULL")
    others = F.explode(F.filter(F.array(*[F.lit(int(f)) for f in folds]), lambda f: ~f.eqNullSafe(F.col("_fold"))))
    median = ["held_out", "column_name"]
    checkpoint_dir(df.sparkSession)
    sketches = rows.groupBy("_fold").agg(*[F.kll_sketch_agg_double(c, _SKETCH_SIZE).alias(c) for c in cols]).unpivot(
        ["_fold"], cols, "column_name", "sketch").withColumn("_n", F.kll_sketch_get_n_double("sketch")).where("_n > 0")
    merged = sketches.select(others.alias("held_out"), "column_name", "sketch", "_n").groupBy(*median).agg(
        F.kll_merge_agg_double("sketch").alias("sketch"), F.sum("_n").alias("_n"))
    low, high = (F.kll_sketch_get_quantile_double("sketch", F.lit(0.5 + side)) for side in (-_SKETCH_MARGIN, _SKETCH_MARGIN))
    sizes = merged.select(*median, "_n", low.alias("_low"), high.alias("_high")).checkpoint()

    def medians(ends: DataFrame) -> DataFrame:
        """The medians of the columns of ``ends``, searched between _low and _high, or everywhere if these are NULL."""
        inside = F.when(F.col("_low").isNull() | (F.col("value") >= F.col("_low")), F.col("value"))
        # one row of ends per column; what lies below becomes one NULL entry, which comes first
        counts = values.join(F.broadcast(ends), "column_name").where("_high IS NULL OR value <= _high").groupBy(
            "_fold", "column_name", inside.alias("value")).agg(F.count("*").alias("_rows"))
        per_median = counts.select(others.alias("held_out"), "column_name", "value", "_rows").groupBy(
            *median, "value").agg(F.sum("_rows").alias("_rows"))
        order = Window.partitionBy(*median).orderBy(F.col("value").asc_nulls_first())
        ranked = per_median.withColumn("_end", F.sum("_rows").over(order)).join(sizes.drop("_low", "_high"), median)

        def value_at(position: Column) -> Column:
            return F.max(F.when((F.col("_end") - F.col("_rows") <= position) & (position < F.col("_end")), F.col("value")))

        return ranked.groupBy(*median).agg(
            ((value_at(F.floor((F.col("_n") - 1) / 2)) + value_at(F.floor(F.col("_n") / 2))) / 2).alias("q"))

    found = medians(sizes.groupBy("column_name").agg(F.min("_low").alias("_low"), F.max("_high").alias("_high"))).where(
        "q IS NOT NULL").checkpoint()
    missed = sizes.join(found, median, "left_anti").select("column_name").distinct()
    if missed.isEmpty():
        return found
    everywhere = missed.withColumns({end: F.lit(None).cast("double") for end in ("_low", "_high")})
    return found.join(missed, "column_name", "left_anti").select(*found.columns).unionByName(medians(everywhere))


def exact_quantiles_wide(df: DataFrame, columns: Sequence[str], probs: Sequence[float],
                         group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles of several numeric columns (long form: groups, column_name, p, q)."""
    groups = list(group_cols)
    narrow = df.select(*groups, *[F.col(c).cast("double").alias(c) for c in columns])
    long = narrow.unpivot(groups, list(columns), "column_name", "value")
    return exact_quantiles(long, groups + ["column_name"], "value", probs)
