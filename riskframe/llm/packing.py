"""Packing documents into training sequences of fixed length.

Documents become token pieces, and pieces are packed by best fit in rounds.
In each round the waiting pieces, longest first, look for the sequence whose
gap is the tightest that holds them. Many pieces want the same gap size;
their rank decides who gets which gap, and who waits for the next round, when
the gaps have shrunk. Where the waiting pieces fit no gap, new sequences open.

Pieces and gaps have at most as many sizes as a sequence has tokens. So one
sweep over the counts per size settles a round for any number of pieces, and
Spark carries it out: it ranks pieces and gaps by a distributed sort and joins
them by rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.batches import SLICE_BYTES, text_slices
from riskframe.llm.rows import written
from riskframe.llm.tokens import Encoder, Vocabulary, read_vocabulary, tokenizer_path
from riskframe.operators.ranking import cumulative_before
from riskframe.session import checkpoint_dir
from riskframe.sources import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


class Match(NamedTuple):
    """Pieces of one length with ranks from ``first`` up to ``last`` (exclusive) enter gaps of one size.

    ``each`` of them share a gap; the gaps' ranks start at ``first_gap``. Gaps
    as long as a sequence are new sequences, numbered from ``first_gap``.
    """

    round: int
    length: int
    first: int
    last: int
    each: int
    room: int
    first_gap: int


MATCH_TYPE = "round int, length int, first long, last long, each long, room int, first_gap long"


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, sequence_tokens: int = SEQUENCE_TOKENS,
                 end: int = END_OF_DOCUMENT, keep_ids: bool = False, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` (and ``ids``) of every document's pieces.

    A document is its tokens and the id ``end``. If it is longer than a
    sequence it is cut into pieces of full length, the first of which may be
    shorter. A NULL text counts as empty: a piece with the end alone. A task
    holds the tokens of ``slice_bytes`` of text, or of one longer document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for part in text_slices(batches, slice_bytes):
            ids = [np.append(encoder.encode(text or ""), np.uint32(end)) for text in part["text"].to_pylist()]
            sizes = np.array([len(own) for own in ids])
            counts = -(-sizes // sequence_tokens)
            row = np.repeat(np.arange(len(ids)), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            # the pieces after the first are full, so they are measured from the end
            ends = sizes[row] - (counts[row] - 1 - piece) * sequence_tokens
            starts = np.maximum(ends - sequence_tokens, 0)
            flat, before = np.concatenate(ids).astype("<u4"), np.cumsum(sizes) - sizes
            edges = np.append(before[row] + starts, len(flat))
            crcs = [zlib.crc32(flat[a:b]) for a, b in zip(edges, edges[1:], strict=False)]
            columns = [part["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(starts, pa.int64()),
                       pa.array(ends - starts, pa.int64()), pa.array(crcs, pa.int64())]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(flat.view(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, kinds)


def _sweep(number: int, waiting: np.ndarray, taken: np.ndarray, gaps: np.ndarray, next_id: int) -> list[Match]:
    """Matches of one round.

    ``waiting`` and ``gaps`` count pieces by length and gaps by size, ``taken``
    the pieces of each length that are placed; all three are brought up to
    date. ``next_id`` numbers the next new sequence.
    """
    size, matches = len(gaps) - 1, []
    free, left_over = gaps.copy(), np.zeros_like(gaps)

    def place(length: int, count: int, each: int, room: int, first_gap: int) -> None:
        matches.append(Match(number, length, int(taken[length]), int(taken[length]) + count, each, room, first_gap))
        taken[length] += count
        waiting[length] -= count
        full, rest = divmod(count, each)
        left_over[room - each * length] += full
        if rest:
            left_over[room - rest * length] += 1

    # pieces that no gap holds need new sequences: one each if over half a sequence long, and enough for all tokens
    widest = max(np.flatnonzero(gaps), default=0)
    stuck = np.where(np.arange(size + 1) > widest, waiting, 0)
    new = max(int(stuck[size // 2 + 1:].sum()), -(-int(stuck @ np.arange(size + 1)) // size))
    for length in range(size, 0, -1):
        count = min(new, int(stuck[length]))
        if count:
            place(length, count, 1, size, next_id)
            next_id, new = next_id + count, new - count
    for length in range(size, 0, -1):
        while waiting[length]:
            fitting = np.flatnonzero(free[length:size])
            if not len(fitting):
                break
            room = length + int(fitting[0])
            each = room // length
            count = min(int(waiting[length]), int(free[room]) * each)
            place(length, count, each, room, int(gaps[room] - free[room]))
            free[room] -= -(-count // each)
    gaps[:] = free + left_over
    gaps[0] = 0
    return matches


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place, gapless from 0 in each sequence.

    ``pieces`` has ``doc_id, piece, length`` with lengths from 1 to
    ``sequence_tokens``, and may have more columns. Repeated rows are packed
    each. Sequence ids are unique numbers; a table without rows gives none.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    order = [c for c, kind in pieces.dtypes if c != "length" and not kind.startswith(("array", "map"))]
    ranked = cumulative_before(pieces, ["length"], order, None, "piece_rank").checkpoint()
    waiting = np.zeros(sequence_tokens + 1, np.int64)
    for row in ranked.groupBy("length").count().collect():
        waiting[row["length"]] = row["count"]
    taken, gap_counts = np.zeros_like(waiting), np.zeros_like(waiting)
    gap_type = "sequence_id long, room int"
    gaps, matches, ranks, next_id = spark.createDataFrame([], gap_type), [], [], 0
    while waiting.any():
        number = len(ranks)
        found = _sweep(number, waiting, taken, gap_counts, next_id)
        matches += found
        opened = [m for m in found if m.room == sequence_tokens]
        placed = [m for m in found if m.room < sequence_tokens]
        if placed:
            at = cumulative_before(gaps, ["room"], ["sequence_id"], None, "gap_rank").checkpoint()
            ranks.append(at.withColumn("round", F.lit(number)))
            gaps = _shrink(at, spark.createDataFrame(placed, MATCH_TYPE))
        else:
            ranks.append(None)
        if opened:
            total = opened[-1].first_gap + opened[-1].last - opened[-1].first
            new = F.broadcast(spark.createDataFrame(opened, MATCH_TYPE))
            ids = spark.range(next_id, total).withColumnRenamed("id", "sequence_id")
            inside = (ids["sequence_id"] >= new["first_gap"]) & (
                ids["sequence_id"] < new["first_gap"] + new["last"] - new["first"])
            gaps = gaps.unionByName(ids.join(new, inside).select(
                "sequence_id", (F.lit(sequence_tokens) - F.col("length")).cast("int").alias("room"))
                .where("room > 0"))
            next_id = total
    if not matches:
        return pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return _placed(ranked, F.broadcast(spark.createDataFrame(matches, MATCH_TYPE)),
                   [r for r in ranks if r is not None], sequence_tokens)


def _shrink(ranked_gaps: DataFrame, matches: DataFrame) -> DataFrame:
    """What is left of the gaps after a round; filled sequences leave the table."""
    used = F.broadcast(matches.select(
        F.col("room").alias("at"), "first_gap", "each", "length", (F.col("last") - F.col("first")).alias("count")))
    before = (F.col("gap_rank") - F.col("first_gap")) * F.col("each")
    inside = (F.col("room") == F.col("at")) & (before >= 0) & (before < F.col("count"))
    entered = F.least(F.col("each"), F.col("count") - before)
    return ranked_gaps.join(used, inside, "left").select(
        "sequence_id", (F.col("room") - F.coalesce(entered * F.col("length"), F.lit(0))).cast("int").alias("room")
    ).where("room > 0")


def _placed(ranked: DataFrame, matches: DataFrame, ranks: list[DataFrame], size: int) -> DataFrame:
    """Every piece with the sequence that its match and rank give it."""
    columns = [c for c in ranked.columns if c != "piece_rank"]
    m = matches.withColumnRenamed("length", "match_length")
    inside = ((ranked["length"] == m["match_length"]) & (ranked["piece_rank"] >= m["first"])
              & (ranked["piece_rank"] < m["last"]))
    nth = F.col("piece_rank") - F.col("first")
    gap = F.col("first_gap") + F.floor(nth / F.col("each"))
    offset = F.lit(size) - F.col("room") + nth % F.col("each") * F.col("length")
    matched = ranked.join(m, inside).select(*columns, "round", "room", gap.cast("long").alias("gap_rank"),
                                            offset.cast("long").alias("offset"))
    new = matched.where(F.col("room") == size).select(*columns, F.col("gap_rank").alias("sequence_id"), "offset")
    if not ranks:
        return new
    named = ranks[0]
    for other in ranks[1:]:
        named = named.unionByName(other)
    return new.unionByName(matched.where(F.col("room") < size).join(named, ["round", "room", "gap_rank"])
                           .select(*columns, "sequence_id", "offset"))


def pack_texts(docs: DataFrame, vocabulary: Vocabulary, keep_ids: bool = False) -> DataFrame:
    """Places of all pieces of ``docs`` (doc_id, text) in sequences of ``SEQUENCE_TOKENS``, with their token ``ids`` if kept."""
    checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, vocabulary, keep_ids=keep_ids)
    # ranking reads the pieces twice, encoding is the costly part
    if not keep_ids:
        return pack(pieces.checkpoint())
    # the ids are most of the data, so they wait until their places are known
    numbered = written(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    return pack(numbered.drop("ids")).join(numbered.select("row", "ids"), "row").drop("row")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_texts(read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_path()))
