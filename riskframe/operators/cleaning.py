"""Cleaning steps for raw exports: required fields, substring and range
filters, strict timestamp parsing, unit conversion, most-frequent-value fill
and merging of repeated submissions into their newest version.

Everything is a column expression or a grouping, so the steps chain into one
plan and the filters reach the Parquet scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kilojoules per kilocalorie (thermochemical calorie).
KJ_PER_KCAL = 4.184

# ISO date-time text: date, 'T' or a space, time to the second, optional 'Z'.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}Z?$"


def drop_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(how="any", subset=list(columns))


def contains_filter(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose ``column`` contains ``text`` (case-sensitive); NULL never matches."""
    return df.where(F.coalesce(F.col(column).contains(text), F.lit(False)))


def count_list_items(column: str | Column, sep: str = ",") -> Column:
    """Number of ``sep``-separated items that are non-empty after trimming; NULL for NULL."""
    c = F.col(column) if isinstance(column, str) else column
    items = F.split(c, sep)
    return F.size(F.filter(items, lambda s: F.length(F.trim(s)) > 0)).cast("int")


def in_range_or_null(columns: Sequence[str], lo: float, hi: float) -> Column:
    """True when every listed value is NULL or within [lo, hi]."""
    ok = F.lit(True)
    for c in columns:
        ok = ok & (F.col(c).isNull() | F.col(c).between(lo, hi))
    return ok


def range_filter(df: DataFrame, columns: Sequence[str], lo: float, hi: float) -> DataFrame:
    """Rows whose listed values are all NULL or inside [lo, hi] (bounds kept)."""
    return df.where(in_range_or_null(columns, lo, hi))


def range_filter_share(df: DataFrame, columns: Sequence[str], lo: float, hi: float) -> DataFrame:
    """One row: rows_before, rows_after, removed_pct, from a single aggregate."""
    stats = df.agg(F.count(F.lit(1)).alias("rows_before"),
                   F.count_if(in_range_or_null(columns, lo, hi)).alias("rows_after"))
    return stats.select(
        F.col("rows_before").cast("long"), F.col("rows_after").cast("long"),
        F.try_divide((F.col("rows_before") - F.col("rows_after")).cast("double") * 100.0,
                     F.col("rows_before").cast("double")).alias("removed_pct"))


def parse_iso_utc(column: str | Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' (or a space for 'T'), optional trailing 'Z', read as
    UTC; any other text, or an impossible date, gives NULL."""
    c = F.col(column) if isinstance(column, str) else column
    body = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
    parsed = F.try_to_timestamp(F.concat(body, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    return F.when(c.rlike(ISO_DATETIME_PATTERN), parsed)


def parse_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: n_null_text, n_unparsed, n_parsed, min_ts, max_ts (one pass)."""
    aggs = []
    for i, c in enumerate(columns):
        ts = parse_iso_utc(c)
        aggs += [F.count_if(F.col(c).isNull()).alias(f"nn{i}"),
                 F.count_if(F.col(c).isNotNull() & ts.isNull()).alias(f"nu{i}"),
                 F.count(ts).alias(f"np{i}"), F.min(ts).alias(f"lo{i}"), F.max(ts).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"nn{i}").cast("long").alias("n_null_text"),
                      F.col(f"nu{i}").cast("long").alias("n_unparsed"), F.col(f"np{i}").cast("long").alias("n_parsed"),
                      F.col(f"lo{i}").alias("min_ts"), F.col(f"hi{i}").alias("max_ts"))
             for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*items)).alias("e")).select("e.*")


def kj_to_kcal(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return c / F.lit(KJ_PER_KCAL)


def most_frequent(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column, ties by the smallest value.

    One grouping over (column, value) pairs; partial aggregation keeps a
    frequent value from concentrating rows in one task.
    """
    cols = list(columns)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # max of (n, inverted order on value) = highest count, then smallest value
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("b"))
    found = {r["column_name"]: r["value"] for r in best.select("column_name", "b.value").collect()}
    return {c: found.get(c) for c in cols}


def fill_with(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs of each column by its value (a NULL value leaves the column as is)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items() if v is not None})


def newest_versions(df: DataFrame, key: str, columns: Sequence[str], count_name: str = "version_count",
                    trim_key: bool = True) -> DataFrame:
    """One row per key: the newest submission and the number of submissions.

    Newest = largest ``last_modified_t``, then largest ``created_t``, then
    smallest ``url``, then the smallest row in column order. Rows without a
    time come after those with one. The choice is a
    min over a struct, an aggregate with map-side combining, so a key with
    many versions does not gather its rows in one task.
    """
    k = F.trim(F.col(key)) if trim_key else F.col(key)
    rest = [c for c in columns if c != key]
    rows = df.where(F.col(key).isNotNull()).select(k.alias(key), *rest)
    times = [part for c in ("last_modified_t", "created_t") for part in (F.col(c).isNull().alias(f"_no_{c}"), (-F.col(c)).alias(f"_{c}"))]
    order = F.struct(*times, F.col("url").alias("_url"), *[F.col(c).alias(c) for c in rest])
    best = rows.groupBy(key).agg(F.min(order).alias("_b"), F.count(F.lit(1)).cast("long").alias(count_name))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in rest], count_name)


def upsert_newest_versions(spark: SparkSession, incoming: DataFrame, target: str, key: str, columns: Sequence[str],
                           count_name: str = "version_count") -> DataFrame:
    """Merge submissions into the table at ``target`` and return the merged table.

    Per key, only rows with a larger ``last_modified_t`` than the stored row
    count, or with any if that has none: the newest of them replaces it, and
    their number is added. Loading rows again, or older ones, changes nothing.

    Every load writes a whole new snapshot, then a one-row note that names it.
    Readers follow the last note, so a load that stops leaves the table as it
    was and can be repeated. One load at a time may write to a target.
    """
    stored, number = _last_snapshot(spark, target)
    rows = incoming.where(F.col(key).isNotNull()).withColumn(key, F.trim(F.col(key)))
    if stored is not None:
        known = stored.select(F.col(key).alias("_key"), F.col("last_modified_t").alias("_stored_t"))
        rows = (rows.join(known, rows[key] == known["_key"], "left")
                .where(F.col("_key").isNull() | (F.col("last_modified_t") > F.col("_stored_t"))
                       | (F.col("_stored_t").isNull() & F.col("last_modified_t").isNotNull())))
    merged = newest_versions(rows, key, columns, count_name)
    if stored is not None:
        old = stored.select(F.col(key).alias("_key"), F.struct(*[F.col(c) for c in stored.columns]).alias("_old"))
        both = merged.join(old, merged[key] == old["_key"], "full")
        rest = [F.when(F.col(key).isNotNull(), F.col(c)).otherwise(F.col(f"_old.{c}")).alias(c)
                for c in merged.columns if c != count_name]
        count = F.coalesce(F.col(count_name), F.lit(0)) + F.coalesce(F.col(f"_old.{count_name}"), F.lit(0))
        merged = both.select(*rest, count.alias(count_name))
    name = f"snapshot-{number + 1}-{uuid.uuid4().hex}"
    merged.write.parquet(f"{target.rstrip('/')}/{name}")
    note = spark.createDataFrame([(number + 1, name)], "number long, name string")
    note.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/notes")
    return spark.read.parquet(f"{target.rstrip('/')}/{name}")


def _last_snapshot(spark: SparkSession, target: str) -> tuple[DataFrame | None, int]:
    """The table that the last note at ``target`` names, and its number; None and 0 before the first load."""
    try:
        notes = spark.read.schema("number long, name string").parquet(f"{target.rstrip('/')}/notes")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, 0
    last = notes.orderBy(F.desc("number")).first()
    return (spark.read.parquet(f"{target.rstrip('/')}/{last['name']}"), last["number"]) if last else (None, 0)
