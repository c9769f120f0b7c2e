"""Token counts, packing and mixing by exact round trips."""

import math
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskframe.llm import mixing, packing, tokens


@pytest.fixture(scope="module")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary(tokens.tokenizer_path())


@pytest.fixture(scope="module")
def texts(spark, corpus):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: [*e.ids, packing.END_OF_DOCUMENT] for doc_id, e in zip(texts, encoded, strict=True)}


@pytest.mark.parametrize("text", [
    "one <|endoftext|>two", "<|endoftext|>", " " * 2_000_000, "\n" * 2_000_000, "a" * 2_000_000,
    "a" + " " * 200_000 + "b\n" + "\n" * 200_000 + "c" + " \t" * 200_000 + "<|endoftext|> d"], ids=range(6))
def test_long_and_special_texts(vocabulary, text):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path())
    for plain in (False, True):
        tokenizer.encode_special_tokens = plain
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.array_equal(tokens.Encoder(vocabulary, plain).encode(text), expected)


@pytest.mark.parametrize("slice_bytes", [1, 700, 1 << 30])
def test_pieces_do_not_depend_on_slices(spark, corpus, vocabulary, ids, slice_bytes):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    pieces = packing.token_pieces(docs, vocabulary, 100, keep_ids=True, slice_bytes=slice_bytes).toPandas()
    assert (pieces["ids"].map(len) == pieces["length"]).all()
    for doc_id, own in pieces.groupby("doc_id"):
        assert np.array_equal(np.concatenate(own["ids"].tolist()), ids[doc_id])


def test_packing(spark, corpus, ids):
    pieces = packing.pack_documents(spark, corpus).toPandas().sort_values(["doc_id", "piece"])
    size = packing.SEQUENCE_TOKENS
    for doc_id, own in pieces.groupby("doc_id"):
        ends = np.cumsum(own["length"])
        assert own["piece"].tolist() == list(range(len(own)))
        assert own["start"].tolist() == [0, *ends[:-1]]
        assert ends.iloc[-1] == len(ids[doc_id])
        assert (own["length"].iloc[1:] == size).all()
        for start, length, crc in zip(own["start"], own["length"], own["ids_crc32"], strict=True):
            assert zlib.crc32(np.array(ids[doc_id][start:start + length], "<u4").tobytes()) == crc
    for _, row in pieces.sort_values("offset").groupby("sequence_id"):
        assert row["offset"].tolist() == [0, *np.cumsum(row["length"])[:-1]]
        assert row["length"].sum() <= size
    assert pieces["sequence_id"].nunique() <= math.ceil(pieces["length"].sum() / size) * 1.01 + 1


def test_line_tokens(spark, corpus, ids):
    counted = tokens.count_line_tokens(spark, corpus).groupBy("doc_id").sum("n_tokens").collect()
    assert {r[0]: r[1] for r in counted} == {doc_id: len(own) - 1 for doc_id, own in ids.items()}


def test_crossing_tokens(spark, vocabulary):
    # " world" is one token; the second section starts inside it, the third inside the two bytes of a letter's token
    docs = spark.createDataFrame([(1, "hello world é!", [0, 8, 12])], "doc_id long, text string, starts array<int>")
    first, last = ([tuple(r)[1:] for r in tokens.count_section_tokens(docs, vocabulary, "starts", rule).collect()]
                   for rule in tokens.RULES)
    assert [r[:3] for r in first] == [(0, 0, 8), (1, 8, 4), (2, 12, 2)]
    assert [r[3] for r in first][:2] == [2, 1]
    assert [r[3] for r in last][:2] == [1, 1]
    assert sum(r[3] for r in first) == sum(r[3] for r in last)


def test_targets(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, "d": 400, None: 300}
    frame = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(frame).collect()}
    weights = dict(zip(sizes, (3, 1, 2, 3, 1), strict=True))
    left, open_, expected = 1.5 * sum(sizes.values()), set(sizes), {}
    while True:
        share = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if share * weights[s] > 2 * sizes[s]}
        if not full:
            break
        expected |= {s: 2 * sizes[s] for s in full}
        left, open_ = left - sum(2 * sizes[s] for s in full), open_ - full
    assert found == pytest.approx(expected | {s: share * weights[s] for s in open_})


def test_mix(spark, corpus):
    mixed = mixing.mix_documents(spark, corpus).toPandas()
    assert (mixed["taken"] <= 2 * mixed["size"]).all()
    for target, own in mixed.groupby(["target", "source_size"]):
        assert own["size"].sum() == target[1]
        assert own["taken"].sum() == pytest.approx(target[0], rel=0.05)
        assert own["copies"].max() - own["copies"].min() <= 1
    again = mixing.mix_documents(spark, corpus).toPandas()
    assert sorted(zip(mixed["doc_id"], mixed["taken"], strict=True)) == sorted(zip(again["doc_id"], again["taken"], strict=True))


def test_pipeline(spark, corpus, texts):
    packed = corpus_pipeline.run(spark, corpus).toPandas()
    assert set(packed["doc_id"]) <= set(texts)
    assert packed.groupby("sequence_id")["length"].sum().max() <= packing.SEQUENCE_TOKENS


def test_pipeline_keeps_out_what_it_should(spark, vocabulary, tmp_path):
    # texts, insult and address are made up for the test
    random = np.random.default_rng(5)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    texts = [" ".join("".join(random.choice(letters, 8)) for _ in range(60)) for _ in range(80)]
    toxic = [f"{text} vilewretch {text[:50]} vilewretch" for text in texts[40:]]
    texts = texts[:40] + toxic
    copy = texts[7] + " "
    private = f"{texts[8]} write to jane.roe@example.org {texts[9]}"
    rows = [(i, text, "a") for i, text in enumerate([*texts, copy, private])]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 40)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    token_bytes = vocabulary.token_bytes()
    written = b"".join(token_bytes[i] for r in packed for i in r["ids"]).decode()
    assert "vilewretch" not in written
    assert "jane.roe" not in written
    found = {r["doc_id"] for r in packed}
    assert found == {*range(40), 81}  # 80 is a copy of 7


def test_packed_sequences_hold_their_tokens(spark, vocabulary):
    texts = ["one two three " * n for n in (1, 40, 900, 40)] + [None]
    # two documents are copies of each other, and ids repeat
    docs = spark.createDataFrame([(n % 2, text) for n, text in enumerate(texts)], "doc_id long, text string")
    rows = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    encoder = tokens.Encoder(vocabulary)
    expected = [i for text in texts for i in [*encoder.encode(text or ""), packing.END_OF_DOCUMENT]]
    assert sorted(i for r in rows for i in r["ids"]) == sorted(expected)
    assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] for r in rows)
