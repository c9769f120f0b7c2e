"""Key and referential checks between the source tables.

Membership is always an anti or semi join on distinct keys (never a
collected list), so the checks scale with the tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.profile import distinct_row_count


class DataCheckError(RuntimeError):
    """A validation failed and no quarantine location was given."""


def semi_split(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (left semi join)."""
    return df.join(keys.select(key), key, "left_semi")


def membership(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean ``flag``: the row's key occurs in ``keys``."""
    marks = keys.select(key).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, key, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def orphan_summary(child: DataFrame, parent_keys: DataFrame, key: str, child_name: str) -> DataFrame:
    """One row: child_table, key_column, child_keys, orphan_keys, orphan_rows, null_key_rows.

    The child is read once and reduced to its keys before they are looked up.
    """
    per_key = child.groupBy(F.col(key).alias("_k")).agg(F.count("*").alias("_rows"))
    parents = parent_keys.select(F.col(key).alias("_k"))
    missing = F.col("_k").isNotNull() & ~F.col("_known")

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_rows"))), F.lit(0))

    return membership(per_key, parents, "_k", "_known").agg(
        F.count("_k").alias("child_keys"), F.count_if(missing).alias("orphan_keys"),
        rows_where(missing).alias("orphan_rows"), rows_where(F.col("_k").isNull()).alias("null_key_rows")).select(
        F.lit(child_name).alias("child_table"), F.lit(key).alias("key_column"), "*")


def orphan_rows(child: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    parents = parent_keys.select(key).where(F.col(key).isNotNull())
    return child.where(F.col(key).isNotNull()).join(parents, key, "left_anti")


def key_report(df: DataFrame, table_name: str, key_cols: Sequence[str], label: Column | None = None) -> DataFrame:
    """One row: rows, null_key_rows, dup_key_rows, exact_dup_rows, bad_label_rows."""
    keys = list(key_cols)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c")).withColumn("_null", any_null)
    key_stats = per_key.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_c"))), F.lit(0)).alias("null_key_rows"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_c") > 1), F.col("_c"))), F.lit(0)).alias("dup_key_rows"))
    distinct_rows = distinct_row_count(df).scalar()
    bad = (df.agg(F.count_if(label)).scalar() if label is not None else F.lit(0))
    return key_stats.select(
        F.lit(table_name).alias("table_name"), F.col("rows").cast("long"),
        F.col("null_key_rows").cast("long"), F.col("dup_key_rows").cast("long"),
        (F.col("rows") - distinct_rows).cast("long").alias("exact_dup_rows"),
        bad.cast("long").alias("bad_label_rows"))


def bad_key_rows(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Rows with a NULL key column or a key that occurs more than once."""
    keys = list(key_cols)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    dup = (df.where(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
           .where(F.col("_c") > 1).select(*keys))
    return df.where(any_null).unionByName(df.join(dup, keys, "left_semi"))
