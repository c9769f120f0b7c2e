"""Rows of tables whose ids may be missing or repeated, and tables between two steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import checkpoint_dir


def keyed(docs: DataFrame) -> DataFrame:
    """``row`` (a hash of 128 bits) and ``doc`` (all columns) of every row of ``docs``.

    Only rows that are equal in every column share a key, and these can stand
    for each other. So decisions on rows can be joined back to the table
    without a copy of it.
    """
    columns = [F.to_json(F.struct(F.col(f"`{c}`"))) if "map<" in kind else F.col(f"`{c}`") for c, kind in docs.dtypes]
    # hashes pass over NULLs, so these are told by a column of their own
    columns.append(F.concat(*[F.col(f"`{c}`").isNull().cast("string") for c in docs.columns]))
    return docs.select(F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b")).alias("row"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))


def written(table: DataFrame, name: str) -> DataFrame:
    """``table`` as read back from a new folder beside the checkpoints; smaller there than as a checkpoint."""
    spark = table.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.parquet(path)
