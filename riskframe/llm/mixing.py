"""Mixing sources to target weights by systematic sampling.

Each source gets a target size by its weight. Its documents are lined up by
size, each with the same expected number of copies; along the running sum of
these, shifted by one random offset, a document is taken once for every whole
number crossed. So every document is taken the expected number of times,
rounded up or down, and sizes even out along the line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.rows import keyed
from riskframe.operators.ranking import cumulative_before
from riskframe.session import checkpoint_dir
from riskframe.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
#: Size of the mix relative to all documents, and of a source in it relative to the source.
TOTAL, MOST = 1.5, 2.0
SEED = 20240501
#: Random offsets tried for each source; a few large documents can make one offset miss the target.
OFFSETS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL,
                   most: float = MOST) -> DataFrame:
    """``place, source, source_size, target`` for every source of ``sizes`` (source, size).

    Sources in code-point order, NULL last, take the weights in turn and
    share ``total`` times all sizes. A source stops at ``most`` times its
    size; what it leaves is shared by the others by weight. With sources in
    the order in which they reach that limit, the common share per unit of
    weight is the largest of those that each beginning of the order implies.
    There is one row per source, so the windows here are small.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    placed = by_source.withColumn("place", turn).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1))
    limit = F.col("source_size") * most
    order = Window.orderBy(limit / F.col("weight"), "place")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * total - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shared = placed.withColumn("share", left / weight_left)
    return shared.select("place", "source", "source_size", F.least(
        limit, F.max("share").over(everything) * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most: float = MOST,
        seed: int = SEED) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``docs`` has doc_id, source and text; a document's size is its number of
    words, and ``taken`` is its size times its copies. The offset of a source
    follows from ``seed``, so reruns agree. NULL sources form one source,
    NULL texts have size 0; repeated rows are documents of their own.
    """
    return _mixed(docs.select("doc_id", "source", "text"), weights, total, most, seed)


def _mixed(docs: DataFrame, weights: Sequence[float], total: float, most: float, seed: int) -> DataFrame:
    """The result of ``mix`` with all columns of ``docs`` but the text."""
    checkpoint_dir(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("source", "text")]
    sized = docs.select(*own, "source", word_count(F.col("text")).alias("size")).checkpoint()
    targets = source_targets(sized, weights, total, most).checkpoint()
    of_source = targets.withColumnRenamed("source", "named")
    placed = sized.join(of_source, sized["source"].eqNullSafe(of_source["named"])).drop("named")
    lined_up = cumulative_before(placed, ["place"], ["size", *own], None, "before").checkpoint()
    copied = lined_up.join(_offsets(lined_up, seed), "place").withColumn("copies", _copies(F.col("offset")))
    return copied.select(
        *own, "source", "size", F.col("source_size").cast("long").alias("source_size"), "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def _copies(offset: Column) -> Column:
    """Whole numbers crossed by a row's share of the running sum of expected copies."""
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    return (F.floor((F.col("before") + 1) * rate + offset) - F.floor(F.col("before") * rate + offset)).cast("long")


def _offsets(lined_up: DataFrame, seed: int) -> DataFrame:
    """``place, offset``: of a few random offsets the one whose total comes nearest the source's target."""
    drawn = [F.pmod(F.xxhash64(F.lit(seed + i), F.col("place")), F.lit(1 << 30)) / float(1 << 30)
             for i in range(OFFSETS)]
    totals = lined_up.groupBy("place").agg(
        F.first("target").alias("target"), *[F.sum(_copies(u) * F.col("size")).alias(f"total_{i}")
                                             for i, u in enumerate(drawn)])
    tried = F.array(*[F.struct(F.abs(F.col(f"total_{i}") - F.col("target")).alias("miss"), u.alias("offset"))
                      for i, u in enumerate(drawn)])
    return totals.select("place", F.array_min(tried)["offset"].alias("offset")).checkpoint()


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document the mix takes."""
    return mix(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most: float = MOST,
             seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` in the mix, each as often as it is taken."""
    rows = keyed(docs)
    # equal rows share what they are taken, and one of them takes the rest
    copies = (_mixed(rows.select("row", "doc.doc_id", "doc.source", "doc.text"), weights, total, most, seed)
              .groupBy("row").agg(F.sum("copies").alias("copies"), F.count("*").alias("rows"))
              .select("row", F.floor(F.col("copies") / F.col("rows")).alias("each"), (F.col("copies") % F.col("rows")).alias("rest"))
              .where("each > 0 or rest > 0").checkpoint())
    rest = rows.join(copies.where("rest > 0"), "row").dropDuplicates(["row"])
    taken = (rows.join(copies.where("each > 0"), "row").select("doc", F.col("each").alias("copies"))
             .unionByName(rest.select("doc", F.col("rest").alias("copies"))))
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")
