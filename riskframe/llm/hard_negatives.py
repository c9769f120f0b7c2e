"""Hard negatives for training embeddings: rows of other labels that are nearly as close as a positive.

Scores are inner products of whole numbers, and several rows are scored by one
multiplication: their components, shifted to be positive, stand side by side in
the fields of one wide number, so that the product with an anchor's component
holds all their products. Fields are wide enough for the sum over all
components, and unpacking them gives exact scores.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import checkpoint_dir

#: Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative has at least and at most so many hundredths of the positive's score.
BAND = (30, 90)
#: Anchors and rows, on average, in the blocks that are compared, and anchors scored at once.
ANCHOR_BLOCK, ROW_BLOCK, STRIP = 4096, 4096, 256
#: Bits of a double that hold a whole number exactly, and of these the most for one score.
EXACT_BITS, SCORE_BITS = 53, 48


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all ``anchors`` with all ``rows``, both of whole numbers.

    Wide numbers are doubles where these hold the products exactly, so that
    the multiplication is a matrix product, and else Python's whole numbers.
    """
    a, r = int(np.abs(anchors).max()), int(np.abs(rows).max())
    width = (4 * a * r * rows.shape[1]).bit_length() + 1
    exact = width <= SCORE_BITS
    kind, fields = (np.float64, EXACT_BITS // width) if exact else (object, 4)
    shifted, shifted_anchors = rows + r, anchors + a
    padded = np.concatenate([shifted, np.zeros((-len(rows) % fields, rows.shape[1]), rows.dtype)])
    wide = sum(padded[i::fields].astype(kind) * (1 << width * i) for i in range(fields))
    products = shifted_anchors.astype(kind) @ wide.T
    if exact:
        products = products.astype(np.int64)
    scores = np.empty((len(anchors), len(padded)), products.dtype)
    for i in range(fields):
        scores[:, i::fields] = products >> width * i & (1 << width) - 1
    # less what the shifts have added to each score
    return (scores[:, :len(rows)] - a * shifted.sum(axis=1) - r * shifted_anchors.sum(axis=1)[:, None]
            + a * r * rows.shape[1])


def _whole(vectors: pd.Series) -> np.ndarray:
    """Scaled components as whole numbers; as Python's own where a double's exact bits end."""
    scaled = np.floor(np.stack(vectors.to_numpy()) * float(SCALE))
    return scaled.astype(np.int64) if np.abs(scaled).max() < 1 << 20 else np.frompyfunc(int, 1, 1)(scaled)


class _Ranked:
    """The scores of an anchor with a block of rows, in order; of equal scores the smaller id is higher."""

    def __init__(self, scores: np.ndarray, ids: np.ndarray) -> None:
        # one number orders by score and id: the ids ascend, so places count from the back
        self._keys = np.sort(scores * len(ids) + np.arange(len(ids) - 1, -1, -1))
        self._ids = ids

    def highest(self, count: int, low: int | None = None, high: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``count`` highest scores from ``low`` to ``high``, highest first."""
        n = len(self._ids)
        end = n if high is None else int(np.searchsorted(self._keys, (high + 1) * n))
        start = 0 if low is None else int(np.searchsorted(self._keys, low * n))
        keys = self._keys[max(start, end - count):max(start, end)][::-1]
        return self._ids[n - 1 - (keys % n).astype(np.int64)], keys // n


def _compare(anchors: DataFrame, rows: DataFrame, within: str | None, pick: Callable, kinds: str) -> DataFrame:
    """What ``pick`` finds for every anchor in every block of rows.

    Anchors and rows meet in blocks, if their vectors are of equal length and
    they agree in the column ``within``. ``pick`` gets an anchor's row, and
    scores, ids and labels of the block's rows; it gives lists of column values.
    """
    keys = ["length", "within"]
    sides = [side.withColumns({"length": F.size("vector"), "within": F.col(within) if within else F.lit(0)})
             for side in (anchors, rows)]
    counts = [side.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias(name)) for side, size, name in zip(
        sides, (ANCHOR_BLOCK, ROW_BLOCK), ("anchor_blocks", "row_blocks"), strict=True)]
    blocks = counts[0].join(counts[1], keys)
    cell = ["anchor_block", "row_block"]
    dealt = []
    for side, own, other in zip(sides, cell, cell[::-1], strict=True):
        dealt.append(side.join(blocks, keys).withColumns({
            own: F.pmod(F.xxhash64("vec_id"), F.col(f"{own}s")).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))}).drop("anchor_blocks", "row_blocks"))
    names = [part.split()[0] for part in kinds.split(", ")]

    def compared(of_anchors: pd.DataFrame, of_rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(of_anchors) and len(of_rows) and of_rows["length"].iat[0]:
            of_rows = of_rows.sort_values("vec_id")
            ids, labels, whole = of_rows["vec_id"].to_numpy(), of_rows["label"].to_numpy(), _whole(of_rows["vector"])
            for at in range(0, len(of_anchors), STRIP):
                strip = of_anchors.iloc[at:at + STRIP]
                for anchor, scores in zip(strip.itertuples(), packed_products(_whole(strip["vector"]), whole), strict=True):
                    found += pick(anchor, scores, ids, labels)
        return pd.DataFrame(found, columns=names)

    return dealt[0].groupBy(*keys, *cell).cogroup(dealt[1].groupBy(*keys, *cell)).applyInPandas(compared, kinds)


def _first(found: DataFrame, groups: list[str], score: str, other: str, count: int) -> DataFrame:
    """The ``count`` highest rows of each group with their ``rank``."""
    order = Window.partitionBy(*groups).orderBy(F.col(score).desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _usable() -> Column:
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite, F.lit(False))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        band: tuple[int, int] = BAND) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` is a condition
    on these. Anchors are compared with all rows, by the inner product of their
    components times ``SCALE``, rounded down; of equal scores the smaller id
    comes first. An anchor's positives are its first ``positives`` other rows
    of the same label. Each of them gets its first ``negatives`` rows of other
    labels with a score inside the ``band``, in hundredths of the positive's.

    Rows without id or label, without vector, or with a component that is NULL
    or not finite take no part. A repeated id counts once, with its smallest
    label and vector. Vectors of different length, and empty ones, have no
    score. Scores must fit a long.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = (vectors.withColumn("is_anchor", is_anchor)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.col("embedding").cast("array<double>").alias("vector"), "is_anchor")
            .where(_usable()).groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
            .select("vec_id", "row.*").checkpoint())
    # aliases, as both sides of a comparison must differ in their columns
    anchors = rows.where("is_anchor").select(*[F.col(c).alias(c) for c in ("vec_id", "label", "vector")])
    rows = rows.drop("is_anchor")

    def same_label(anchor: tuple, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        others = ids != anchor.vec_id
        found = _Ranked(scores[others], ids[others]).highest(positives) if others.any() else ((), ())
        return [(anchor.vec_id, i, score) for i, score in zip(*found, strict=True)]

    def other_labels(anchor: tuple, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        others = labels != anchor.label
        if not others.any():
            return []
        ranked, found = _Ranked(scores[others], ids[others]), []
        for positive in anchor.positives:
            score = int(positive["score"])
            near = ranked.highest(negatives, -(-band[0] * score // 100), band[1] * score // 100)
            found += [(anchor.vec_id, positive["vec_id"], i, score, own) for i, own in zip(*near, strict=True)]
        return found

    near = _first(_compare(anchors, rows, "label", same_label, "anchor_id long, vec_id long, score long"),
                  ["anchor_id"], "score", "vec_id", positives)
    own = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    found = _compare(anchors.join(own, "vec_id").checkpoint(), rows, None, other_labels, (
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"))
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
