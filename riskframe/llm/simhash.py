"""Near-duplicate texts by SimHash fingerprints.

Texts whose 64-bit fingerprints differ in few bits are linked, and linked
texts form groups. Candidates come from the pigeonring principle: cut two
fingerprints with at most ``k`` differing bits into ``k + 1`` segments on a
ring; then some segment starts a chain in which the first ``l`` segments
together hold at most ``l * k / (k + 1)`` differences, for every ``l``. The
first segment is therefore equal and the second differs in one bit at most:
both are part of the key by which candidates meet. The longer chains are
checked on the pairs that meet, before the full distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.batches import whole_groups
from riskframe.llm.graph import connected_components
from riskframe.llm.rows import keyed
from riskframe.session import checkpoint_dir
from riskframe.sources import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
#: Fingerprints compared with each other in one piece; larger groups are cut into pairs of such blocks.
BLOCK_ROWS = 4096

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_HASHES_AT_ONCE = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles: a bit is set if over half of the shingle hashes have it.

    Words are runs without white space, A-Z in lower case; shorter texts are
    one shingle, texts without a word (and NULL) have fingerprint 0.
    """
    words = _WORD.findall((text or "").encode().translate(_ASCII_LOWER))
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle_words + 1)
    last = ends[-count:] if len(words) >= shingle_words else ends[-1:]
    spans = zip(starts[:count].tolist(), last.tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[s:e], 42) for s, e in spans), np.uint64, count)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, _HASHES_AT_ONCE):
        part = hashes[at:at + _HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``bits`` (the fingerprint as a signed long) of every row's ``text``, and its other columns."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield batch.drop(columns="text").assign(bits=bits.view(np.int64))

    kinds = [f"`{name}` {kind}" for name, kind in docs.dtypes if name != "text"]
    return docs.withColumn("text", F.col("text").cast("string")).mapInPandas(hashed, ", ".join([*kinds, "bits long"]))


def segments(distance: int) -> list[tuple[int, int]]:
    """``(shift, width)`` of ``distance + 1`` segments that cover the fingerprint."""
    parts = distance + 1
    edges = [BITS * i // parts for i in range(parts + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:], strict=False)]


def chain_keys(bits: str, distance: int) -> F.Column:
    """Keys that two fingerprints within ``distance`` share at least once.

    For each start of a chain: the first segment as it is, and the second with
    one bit left out, for each of its bits.
    """
    cut, keys = segments(distance), []
    for i, (shift, width) in enumerate(cut):
        first = F.shiftrightunsigned(bits, shift).bitwiseAND(F.lit((1 << width) - 1))
        shift2, width2 = cut[(i + 1) % len(cut)]
        second = F.shiftrightunsigned(bits, shift2).bitwiseAND(F.lit((1 << width2) - 1))
        for bit in range(width2):
            rest = second.bitwiseAND(F.lit(((1 << width2) - 1) ^ (1 << bit)))
            keys.append(F.struct(F.lit(i * BITS + bit).alias("chain"),
                                 F.shiftleft(first, width2).bitwiseOR(rest).alias("value")))
    return F.array(*keys)


def _viable(differences: np.ndarray, distance: int) -> np.ndarray:
    """Which differences (XOR of two fingerprints) have a chain within budget at every length and in full."""
    counts = np.stack([np.bitwise_count((differences >> np.uint64(s)) & np.uint64((1 << w) - 1))
                       for s, w in segments(distance)]).astype(np.int16)
    parts = len(counts)
    found = np.zeros(differences.shape, bool)
    for start in range(parts):
        total, within = np.zeros(differences.shape, np.int16), np.ones(differences.shape, bool)
        for length in range(1, parts + 1):
            total += counts[(start + length - 1) % parts]
            within &= total * parts <= length * distance
        found |= within
    return found & (np.bitwise_count(differences) <= distance)


def _forest(group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``distance``, one less than the members of each component."""
    left, rights, lefts = group, [], []
    while len(left) > 1:
        frontier, left, root = [left[0]], left[1:], left[0]
        while frontier and len(left):
            near = _viable(left ^ frontier.pop(), distance)
            if near.any():
                found = left[near]
                rights.append(found)
                lefts.append(np.full(len(found), root))
                frontier.extend(found)
                left = left[~near]
    none = np.empty(0, group.dtype)
    return np.concatenate([none, *lefts]), np.concatenate([none, *rights])


def _links_within(bits: np.ndarray, edges: np.ndarray, distance: int) -> pd.DataFrame:
    """Links ``a, b`` inside the groups of fingerprints between ``edges``."""
    sizes, starts = np.diff(edges), edges[:-1]
    pairs = starts[sizes == 2]
    close = pairs[_viable(bits[pairs] ^ bits[pairs + 1], distance)]
    a, b = [bits[close]], [bits[close + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
        x, y = _forest(bits[start:start + size], distance)
        a.append(x)
        b.append(y)
    found = {"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)}
    return pd.DataFrame(found).drop_duplicates()


def fingerprint_links(distinct: DataFrame, distance: int = MAX_BIT_DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect the distinct fingerprints (column ``bits``) within ``distance`` bits.

    Not every close pair is listed, but every close pair is connected.
    Fingerprints meet by key; a key with more than ``BLOCK_ROWS`` of them is
    cut into blocks, and each pair of blocks is a group of its own.
    """
    if distance < 1:
        return distinct.select(F.col("bits").alias("a"), F.col("bits").alias("b")).limit(0)
    # the distinct fingerprints are few bytes in few partitions, their keys are many: spread them first
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = distinct.select("bits").repartition(parts, "bits")
    keyed = spread.select("bits", F.explode(chain_keys("bits", distance)).alias("key")).select("bits", "key.*")
    crowded = (keyed.groupBy("chain", "value").count().where(F.col("count") > BLOCK_ROWS)
               .withColumn("blocks", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")).drop("count"))
    own = F.pmod(F.xxhash64("bits"), F.coalesce("blocks", F.lit(1))).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1),
                        lambda other: F.least(own, other) * F.lit(1 << 16) + F.greatest(own, other))
    dealt = keyed.join(crowded, ["chain", "value"], "left").select(
        "chain", "value", F.explode(cells).alias("cell"), "bits")
    names = ["chain", "value", "cell"]

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, edges in whole_groups(batches, names):
            yield _links_within(frame["bits"].to_numpy(np.int64).view(np.uint64), edges, distance)

    return (dealt.repartition(*names).sortWithinPartitions(*names)
            .mapInPandas(linked, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = MAX_BIT_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id reachable over fingerprints that
    differ in at most ``distance`` bits. Equal fingerprints count once in the
    search, so copies cost one row each and no pair. Texts without a word have
    fingerprint 0 and are linked like any other. Rows without doc_id get a
    fingerprint; a group of only such rows has component NULL. A repeated
    doc_id with different texts belongs to several groups, once each.
    """
    return _grouped(docs.select(F.col("doc_id").cast("long"), "text"), shingle_words, distance).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    """``docs`` with ``bits`` instead of text, ``component`` (a number for each group) and its smallest doc_id."""
    checkpoint_dir(docs.sparkSession)
    hashed = fingerprints(docs, shingle_words).checkpoint()
    distinct = hashed.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    components = connected_components(fingerprint_links(distinct.select("bits"), distance))
    placed = distinct.join(components, distinct["bits"] == components["node"], "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return hashed.join(placed.join(smallest, "component").drop("first_id").checkpoint(), "bits")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       distance: int = MAX_BIT_DISTANCE) -> DataFrame:
    """The rows of ``docs`` that stay when one row of each near-duplicate group does.

    It is the one with the smallest doc_id, if one has an id. Different texts
    stay, also if they share an id or have none.
    """
    rows = keyed(docs)
    found = _grouped(rows.select("row", F.col("doc.doc_id").cast("long").alias("doc_id"), "doc.text"), shingle_words, distance)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = found.groupBy("component").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("doc.*")
