"""Token alignment against a plain loop over all pairs of tokens."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskframe.llm import alignment, tokens

TEXTS = ["Hello world", "ab  cd\n\n\nünï 𝒜 </s> <s>", None, "", "Hello world", "a▁b", "<|endoftext|>x", " ", "Straße 12,50 €",
         "word " * 400, "\x00\x01 tab\t"]


@pytest.fixture(scope="module")
def tokenizers():
    return (alignment.byte_level(tokens.tokenizer_path()),
            alignment.word_pieces(tokens.tokenizer_path(alignment.PIECES)))


def spans(token_bytes, ids):
    at, found = 0, []
    for i in ids:
        found.append((i, at, at + len(token_bytes[i])))
        at = found[-1][2]
    return found


def by_hand(texts, token_bytes):
    """The expected row of each text: numbers of tokens, groups and links, and the digest of the groups."""
    byte_pairs = Tokenizer.from_file(tokens.tokenizer_path())
    byte_pairs.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokens.tokenizer_path(alignment.PIECES))
    found, count = [], Counter()
    for text in texts:
        a = byte_pairs.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        raw = (" " + (text or "")).encode()
        if not text or any(b"".join(table[i] for i in ids) != raw for table, ids in zip(token_bytes, (a, b), strict=True)):
            a = b = []
        a, b = (spans(table, ids) for table, ids in zip(token_bytes, (a, b), strict=True))
        links = [(i, j) for i, s, e in a for j, s2, e2 in b if s < e2 and s2 < e]
        count.update(links)
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [[[str(i) for i, s, e in side if low <= s and e <= high] for side in (a, b)]
                  for low, high in zip([0, *cuts], cuts, strict=False)]
        line = ";".join("|".join(map(",".join, group)) for group in groups)
        found.append((len(a), len(b), groups, links, hashlib.sha256(line.encode()).hexdigest() if groups else ""))
    highest = defaultdict(int)
    for (_, j), n in count.items():
        highest[j] = max(highest[j], n)
    return [(a, b, len(groups), len(links), sum(count[link] == highest[link[1]] for link in links),
             sum(count[link] for link in links), digest) for a, b, groups, links, digest in found]


def test_texts_by_hand(spark, tokenizers):
    rows = [(i // 2, text) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("x")).repartition(3)
    found = alignment.align_texts(docs, *tokenizers, alignment.group_digests, "groups_sha256 string").collect()
    expected = by_hand(TEXTS, [t.token_bytes for t in tokenizers])
    assert expected[5][:2] == (0, 0)  # the pieces give a space back for the mark that stands for one
    assert sorted(tuple(r) for r in found) == sorted((i, *own) for (i, _), own in zip(rows, expected, strict=True))


def test_group_lists(spark, tokenizers):
    docs = spark.createDataFrame([(1, "Hello worlds of ünï"), (2, None), (3, "a")], "doc_id long, text string")
    for row in alignment.align_texts(docs, *tokenizers).collect():
        for side, tokenizer in zip(("first", "second"), tokenizers, strict=True):
            assert sum(row[f"{side}_sizes"]) == len(row[side]) == row[f"n_{side}"]
            assert len(row[f"{side}_sizes"]) == row["n_groups"]
            text = b"".join(tokenizer.token_bytes[i] for i in row[side]).decode()
            assert text == {1: " Hello worlds of ünï", 2: "", 3: " a"}[row["doc_id"]]


def test_documents(spark, tokenizers):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = spark.read.parquet(f"{folder}/documents.parquet").where("coalesce(length(text), 0) < 1500").select("doc_id", "text")
    rows = texts.collect()[:150]
    docs = spark.createDataFrame(rows, texts.schema)
    found = alignment.align_texts(docs, *tokenizers, alignment.group_digests, "groups_sha256 string").collect()
    expected = by_hand([r["text"] for r in rows], [t.token_bytes for t in tokenizers])
    assert sorted(tuple(r)[1:] for r in found) == sorted(expected)


def test_no_texts(spark, tokenizers):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_texts(docs, *tokenizers).count() == 0
