"""Alignment of the tokens that two tokenizers make of the same texts.

Both token sequences tile the bytes of a text. All tokens of both, sorted by
start, fall into groups: a group ends where the next start reaches the furthest
end so far, which is where both tokenizers cut the text. Within a group each
start opens one more overlap of a token of the first with one of the second
tokenizer, a link. Links are counted over all texts, which tells how usual the
links of a text are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.batches import text_slices
from riskframe.llm.rows import written
from riskframe.llm.tokens import Encoder, read_vocabulary, tokenizer_path
from riskframe.sources import read_table

PIECES = "piece_bpe_32k.model"
#: What a tokenizer of word pieces puts before a text; the other one is given it.
PREFIX = " "


class Tokenizer(NamedTuple):
    """``load`` gives, in a task, the function from texts to their ids; ``token_bytes`` has the bytes of each id."""

    load: Callable[[], Callable[[list[str]], list[Sequence[int]]]]
    token_bytes: list[bytes]


def byte_level(path: str) -> Tokenizer:
    """A byte-level BPE file (JSON), applied to texts with ``PREFIX`` before them."""
    vocabulary = read_vocabulary(path)

    def load() -> Callable[[list[str]], list[Sequence[int]]]:
        encoder = Encoder(vocabulary, plain=True)
        return lambda texts: [encoder.encode(PREFIX + text) for text in texts]

    return Tokenizer(load, vocabulary.token_bytes())


def word_pieces(path: str) -> Tokenizer:
    """A model of word pieces with byte fallback, which adds ``PREFIX`` itself."""
    with open(path, "rb") as file:
        model = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    token_bytes = [bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                   for i, name in enumerate(names)]

    def load() -> Callable[[list[str]], list[Sequence[int]]]:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: own.encode(texts, num_threads=1)

    return Tokenizer(load, token_bytes)


class Alignment(NamedTuple):
    """Tokens, groups and links of several texts, one text after the other."""

    #: ids of all tokens
    first: np.ndarray
    second: np.ndarray
    #: tokens up to the end of each group
    first_ends: np.ndarray
    second_ends: np.ndarray
    #: for each link the places of its tokens
    first_at: np.ndarray
    second_at: np.ndarray
    #: groups and links up to the end of each text
    group_ends: np.ndarray
    link_ends: np.ndarray


def coalesce(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``first_ends, second_ends, first_at, second_at`` of an ``Alignment``, from the byte lengths of the tokens."""
    ends = np.concatenate((np.cumsum(first), np.cumsum(second)))
    starts = ends - np.concatenate((first, second))
    of_second = np.arange(len(ends)) >= len(first)
    order = np.lexsort((of_second, starts))
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    second_seen = np.cumsum(of_second[order])
    first_seen = np.arange(1, len(ends) + 1) - second_seen
    breaks = np.append(starts[1:] >= reach[:-1], True)[:len(ends)]
    # where both start a token at one place, the link is that of the later of the two
    opens = np.append(starts[1:] != starts[:-1], True)[:len(ends)]
    return first_seen[breaks], second_seen[breaks], first_seen[opens] - 1, second_seen[opens] - 1


def _align(texts: list[str | None], encoders: Sequence[Callable], token_bytes: Sequence[list[bytes]],
           lengths: Sequence[np.ndarray]) -> tuple[Alignment, np.ndarray]:
    """The alignment of ``texts`` and, for each tokenizer, the numbers of their tokens."""
    full = np.flatnonzero([bool(text) for text in texts])
    encoded = [encode([texts[i] for i in full]) for encode in encoders]
    flat, counts = [[np.empty(0, np.int64)], [np.empty(0, np.int64)]], np.zeros((2, len(texts)), np.int64)
    for i, *both in zip(full, *encoded, strict=True):
        raw = (PREFIX + texts[i]).encode()
        if all(b"".join(map(table.__getitem__, ids)) == raw for table, ids in zip(token_bytes, both, strict=True)):
            for side, ids in enumerate(both):
                flat[side].append(np.asarray(ids, np.int64))
                counts[side, i] = len(ids)
    flat = [np.concatenate(ids) for ids in flat]
    first_ends, second_ends, first_at, second_at = coalesce(*(n[ids] for n, ids in zip(lengths, flat, strict=True)))
    up_to = np.cumsum(counts[0])
    return Alignment(*flat, first_ends, second_ends, first_at, second_at,
                     np.searchsorted(first_ends, up_to, side="right"), np.searchsorted(first_at, up_to)), counts


def _lists(ends: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(values, pa.int32()))


def group_lists(found: Alignment) -> list[pa.Array]:
    """For every text its tokens, and how many of them each group holds."""
    columns = []
    for ids, ends in ((found.first, found.first_ends), (found.second, found.second_ends)):
        up_to = np.append(0, ends)[found.group_ends]
        columns += [_lists(up_to, ids), _lists(found.group_ends, np.diff(ends, prepend=0))]
    return columns


GROUP_LISTS = "first array<int>, first_sizes array<int>, second array<int>, second_sizes array<int>"


def group_digests(found: Alignment) -> list[pa.Array]:
    """For every text the SHA-256 of its groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
    sizes = [np.diff(ends, prepend=0) for ends in (found.first_ends, found.second_ends)]
    group = [np.repeat(np.arange(len(n)), n) for n in sizes]
    # each token is written as up to 8 characters in one long, its digits and what follows it
    written = np.zeros(len(found.first) + len(found.second), np.uint64)
    places = (np.arange(len(found.first)) + (found.second_ends - sizes[1])[group[0]],
              np.arange(len(found.second)) + found.first_ends[group[1]])
    for ids, ends, at, close in ((found.first, found.first_ends, places[0], b"|"),
                                 (found.second, found.second_ends, places[1], b";")):
        back, used = pd.factorize(ids)
        inside, last = (np.array([int.from_bytes(b"%d%b" % (i, mark), "little") for i in used], np.uint64)
                        for mark in (b",", close))
        written[at] = inside[back]
        written[at[ends - 1]] = last[back[ends - 1]]
    characters = written.view(np.uint8).reshape(-1, 8)
    used = characters != 0
    line = characters[used].tobytes()
    tokens = np.append(0, found.first_ends + found.second_ends)[found.group_ends]
    ends = np.append(0, np.cumsum(used.sum(axis=1)))[tokens]
    return [pa.array([hashlib.sha256(line[a:b - 1]).hexdigest() if b > a else ""
                      for a, b in zip(np.append(0, ends), ends, strict=False)], pa.string())]


def align_texts(docs: DataFrame, first: Tokenizer, second: Tokenizer,
                describe: Callable[[Alignment], list[pa.Array]] = group_lists, kinds: str = GROUP_LISTS) -> DataFrame:
    """``doc_id, n_first, n_second, n_groups, n_links, n_best, count_sum`` and what ``describe`` tells, for every row.

    ``docs`` has doc_id and text. The count of a pair of tokens is the number
    of links between them in all texts. ``count_sum`` adds the counts of a
    text's links, ``n_best`` of them have the highest count of their second
    token. ``describe`` gets the alignment of some texts and returns one array
    for each column of ``kinds``, by default the tokens and group sizes.

    Texts that are NULL or empty, and those that a tokenizer does not give
    back byte for byte, have no tokens: zeros and empty lists. Repeated rows
    are texts of their own; other columns are ignored.

    Pairs are counted in two steps, first within a megabyte of text. So what
    is shuffled for them are the different pairs of each such part, and the
    counts return to the parts in the same way.
    """
    spark = docs.sparkSession
    token_bytes = (first.token_bytes, second.token_bytes)
    names = ["part", "doc_id", "n_first", "n_second", "n_groups", "n_links", "places", "times", "pairs"]

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = first.load(), second.load()
        lengths = [np.array([len(token) for token in table]) for table in token_bytes]
        part = TaskContext.get().partitionId() << 32
        for docs_of_part in text_slices(batches):
            part += 1
            n = len(docs_of_part)
            found, counts = _align(docs_of_part["text"].to_pylist(), encoders, token_bytes, lengths)
            pair, pairs = pd.factorize(found.first[found.first_at] << 32 | found.second[found.second_at])
            n_links = np.diff(found.link_ends, prepend=0)
            # the different pairs of each text, and how often it has them
            own, different = pd.factorize(np.repeat(np.arange(n), n_links) << 32 | pair)
            ends = np.searchsorted(different >> 32, np.arange(n), side="right")
            table = pa.StructArray.from_arrays([
                pa.array(pairs >> 32, pa.int32()), pa.array(pairs & 0xFFFFFFFF, pa.int32()),
                pa.array(np.bincount(pair, minlength=len(pairs)), pa.int64())], ["first_id", "second_id", "links"])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, part)), docs_of_part["doc_id"], *map(pa.array, counts),
                pa.array(np.diff(found.group_ends, prepend=0)), pa.array(n_links),
                _lists(ends, different & 0xFFFFFFFF), _lists(ends, np.bincount(own, minlength=len(different))),
                # the pairs of the part stand in its first row
                pa.ListArray.from_arrays(pa.array([0, *[len(pairs)] * n], pa.int32()), table),
                *describe(found)], names + described)

    described = [field.name for field in spark.createDataFrame([], kinds).schema]
    texts = written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(linked, (
        "part long, doc_id long, n_first long, n_second long, n_groups long, n_links long, places array<int>, "
        f"times array<int>, pairs array<struct<first_id: int, second_id: int, links: long>>, {kinds}"
    )), "aligned")
    return _add_counts(texts.drop("pairs"), texts.select(F.col("part").alias("of_part"), F.posexplode("pairs").alias(
        "place", "pair")).select("of_part", "place", "pair.*"), described)


def _add_counts(texts: DataFrame, pairs: DataFrame, described: list[str]) -> DataFrame:
    """``texts`` with the sums over their links; ``pairs`` numbers the pairs of ``of_part`` by ``place``."""
    counts = pairs.groupBy("first_id", "second_id").agg(F.sum("links").alias("count"))
    # one row for each token of the second vocabulary
    highest = counts.groupBy("second_id").agg(F.max("count").alias("highest"))
    rated = counts.join(F.broadcast(highest), "second_id").select(
        "first_id", "second_id", "count", (F.col("count") == F.col("highest")).alias("best"))
    looked_up = pairs.join(rated, ["first_id", "second_id"]).select("of_part", "place", "count", "best")
    kept = ["doc_id", "n_first", "n_second", "n_groups", "n_links"]

    def summed(rows: pa.Table, known: pa.Table) -> pa.Table:
        rows, known = rows.combine_chunks(), known.combine_chunks()
        count, best = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        place = known["place"].to_numpy()
        count[place], best[place] = known["count"].to_numpy(), known["best"].to_numpy()
        places, times = (rows[c].combine_chunks().flatten().to_numpy() for c in ("places", "times"))
        ends = np.cumsum(rows["places"].combine_chunks().value_lengths().to_numpy())
        sums = [np.diff(np.append(0, np.cumsum(values[places] * times))[ends], prepend=0) for values in (best, count)]
        return pa.table([*(rows[c] for c in kept), *map(pa.array, sums), *(rows[c] for c in described)],
                        names=[*kept, "n_best", "count_sum", *described])

    fields = {field.name: field.dataType.simpleString() for field in texts.schema}
    schema = ", ".join([*(f"{c} long" for c in [*kept, "n_best", "count_sum"]), *(f"{c} {fields[c]}" for c in described)])
    return texts.groupBy("part").cogroup(looked_up.groupBy("of_part")).applyInArrow(summed, schema)


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level tokens and the word pieces of every document meet, with a digest of its groups."""
    return align_texts(
        read_table(spark, data_dir, "documents"), byte_level(tokenizer_path()), word_pieces(tokenizer_path(PIECES)),
        group_digests, "groups_sha256 string",
    ).withColumnsRenamed({"n_first": "n_a", "n_second": "n_b"})
