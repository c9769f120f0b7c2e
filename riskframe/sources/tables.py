"""Readers and writers for the study tables.

Parquet is the main source; CSV readers cover the raw exports (header row,
inferred or given schema, optional charset and leading index column). Floating
NaN is turned into NULL at the scan so that the rest of the library has a
single missing-value marker.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The eight tables of the credit study and their join keys.
CREDIT_TABLES = (
    "application_train",
    "application_test",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)

SOURCE_TABLES = CREDIT_TABLES + ("column_description", "food_products")


def _nan_to_null(df: DataFrame) -> DataFrame:
    exprs: list[Column] = []
    changed = False
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
            changed = True
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs) if changed else df


def read_table(spark: SparkSession, data_dir: str, name: str, normalise_nan: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; NaN becomes NULL unless disabled."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return _nan_to_null(df) if normalise_nan else df


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   encoding: str = "UTF-8", drop_index: bool = False) -> DataFrame:
    """CSV with a header row; blanks are NULL; types given or inferred.

    ``drop_index`` removes a leading unnamed index column, as written by
    table exports that include their row index.
    """
    reader = spark.read.option("header", True).option("encoding", encoding)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    df = reader.csv(path)
    if drop_index:
        df = df.drop(df.columns[0])
    return _nan_to_null(df)


def list_tables(spark: SparkSession, folder: str, suffix: str = ".csv",
                exclude: Iterable[str] = ()) -> list[str]:
    """Names of the files directly in ``folder`` ending in ``suffix``.

    The listing is a file-source scan of paths only (the file contents are
    pruned), so it works on any file system Spark can read.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}")
               .option("recursiveFileLookup", "false").load(folder).select("path"))
    skip = set(exclude)
    names = {r["path"].rstrip("/").rsplit("/", 1)[-1] for r in listing.collect()}
    return sorted(n for n in names if n.endswith(suffix) and n not in skip)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write a result table as CSV with a header row; returns the path."""
    df.write.mode(mode).option("header", True).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path
