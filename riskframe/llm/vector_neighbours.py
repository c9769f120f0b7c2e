"""Near-duplicate vectors by comparing all vectors of a label.

No list of neighbours and no index is complete for links as wide as these, so
every pair is compared: a label is dealt into blocks, and each pair of blocks
is one matrix product. What leaves a pair of blocks is one row for each linked
vector, however many links there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.batches import whole_groups
from riskframe.llm.graph import connected_components
from riskframe.session import checkpoint_dir
from riskframe.sources import read_table

MIN_COSINE = 0.93
#: Vectors in a block, and those of them whose cosines are held at once.
BLOCK, STRIP = 8192, 1024


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack([np.asarray(v, np.float64) for v in vectors])
    # twice, so that very large or small values neither overflow nor vanish
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _usable() -> Column:
    """Vectors that can be compared: labelled, of finite numbers, not all zero."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))


def _near(left: np.ndarray, right: np.ndarray, min_cosine: float) -> np.ndarray:
    """Whether each vector of ``left`` is linked with each of ``right``."""
    near = np.empty((len(left), len(right)), bool)
    for at in range(0, len(left), STRIP):
        np.greater_equal(left[at:at + STRIP] @ right.T, min_cosine, out=near[at:at + STRIP])
    return near


def _linked_rows(near: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """How many rows each row of ``near`` is linked with, if its columns stand for ``copies`` rows."""
    return np.concatenate([near[at:at + STRIP] @ copies for at in range(0, len(near), STRIP)])


def _centres(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and each column of ``near`` one row that its links lead to, the same for all they connect; -1 without."""
    of_row, of_column = (np.full(n, -1) for n in near.shape)
    for start in np.flatnonzero(near.any(axis=1)):
        rows = np.array([start]) if of_row[start] < 0 else np.empty(0, int)
        while len(rows):
            of_row[rows] = start
            columns = np.flatnonzero(near[rows].any(axis=0) & (of_column < 0))
            of_column[columns] = start
            rows = np.flatnonzero(near[:, columns].any(axis=1) & (of_row < 0))
    return of_row, of_column


def _links(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """``node, other, links``: for every pair of blocks the linked nodes, each with one that it is connected with.

    The pairs ``node, other`` connect what all links connect, and ``links``
    adds up to the rows linked with a node.
    """
    sized = nodes.select("node", "label", "vector", "copies", F.size("vector").alias("size"))
    blocks = sized.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = sized.join(blocks, ["label", "size"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    cells = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    keys = ["label", "size", "low", "high"]
    rows = dealt.select("label", "size", "node", "vector", "copies", "block", F.inline(cells))

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, edges in whole_groups(batches, keys):
            for a, b in zip(edges, edges[1:], strict=False):
                cell = frame.iloc[a:b]
                same = (cell["low"] == cell["high"]).all()
                left = (cell["block"] == cell["low"]).to_numpy()
                x, y = np.flatnonzero(left), np.flatnonzero(left if same else ~left)
                if not len(x) or not len(y):
                    continue
                nodes, copies, unit = cell["node"].to_numpy(), cell["copies"].to_numpy(), _unit(cell["vector"])
                near = _near(unit[x], unit[y], min_cosine)
                if same:
                    np.fill_diagonal(near, False)
                # within one block, the rows have counted all links
                counts = _linked_rows(near, copies[y]), _linked_rows(near.T, copies[x] * (not same))
                for ends, centres, links in zip((x, y), _centres(near), counts, strict=True):
                    linked = centres >= 0
                    yield pd.DataFrame({"node": nodes[ends[linked]], "other": nodes[x[centres[linked]]],
                                        "links": links[linked]})

    # a number of its own, as partitions joined for their few bytes would leave the comparisons to few tasks
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *keys).sortWithinPartitions(*keys).mapInPandas(
        compared, "node long, other long, links long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (vec_id, embedding, label).

    Rows of one label whose cosine is ``min_cosine`` or more are linked.
    ``n_links`` counts the other rows linked with a row directly,
    ``component_id`` is the smallest vec_id reachable, and that row is kept.
    Equal vectors are searched as one and counted each. Rows without label,
    and vectors that are NULL, zero, or hold NULL or no finite number, have no
    links; vectors of different length are never linked.

    All pairs of different vectors of a label are compared. For n of them this
    takes n squared comparisons and sends each vector to n / ``BLOCK`` tasks.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                          F.col("embedding").cast("array<double>").alias("vector")).withColumn("usable", _usable())
    nodes = (rows.where("usable").groupBy("label", "vector")
             .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    links = _links(nodes, min_cosine).checkpoint()
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    grouped = nodes.join(connected_components(links.select("node", "other")), "node").checkpoint()
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("smallest"))
    placed = (nodes.join(grouped.select("node", "component").join(smallest, "component"), "node", "left")
              .join(counts, "node", "left")
              .select(F.col("label").alias("of_label"), F.col("vector").alias("of_vector"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("smallest", "first_id").alias("smallest")).checkpoint())
    same = F.col("usable") & (F.col("label") == F.col("of_label")) & (F.col("vector") == F.col("of_vector"))
    component = F.coalesce("smallest", "vec_id")
    return rows.join(placed, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def group_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
