"""Token counts per section of a document.

Encoding each section alone would give other tokens than the model sees, as
merges stop at the cut. Here a document is encoded once as a whole, every
token is mapped to the characters it covers, and the token spans are joined
with the section spans. A token that crosses a boundary counts for one
section only, by a stated rule, so that the counts add up to the document's.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources import read_table

#: How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZER = "byte_bpe_50k.json"
#: Runs of white space from this length on are encoded apart, as the pattern above keeps a way back for each character.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
#: The section that a boundary-crossing token counts for: the one with its first or its last character.
RULES = ("first", "last")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """Path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Vocabulary(NamedTuple):
    """Bytes and id of every ordinary token, and text and id of the special ones."""

    tokens: dict[bytes, int]
    special: dict[str, int]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for."""
        all_tokens = self.tokens | {text.encode(): i for text, i in self.special.items()}
        found = [b""] * (max(all_tokens.values()) + 1)
        for token, i in all_tokens.items():
            found[i] = token
        return found


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a byte-level BPE file (JSON); ids follow the merge order."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    # such files write each byte as one printable character: itself, or the next free one from 256 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    return Vocabulary({bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items()
                       if token not in special}, special)


class Encoder:
    """Token ids of texts of any length.

    The strings of special tokens give those tokens, or ordinary ones if
    ``plain`` is set.
    """

    def __init__(self, vocabulary: Vocabulary, plain: bool = False) -> None:
        self._ranks = vocabulary.tokens
        self._special = {} if plain else vocabulary.special
        self._words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=self._ranks,
                                        special_tokens=self._special)

    @cached_property
    def _whole(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=self._ranks, special_tokens={})

    def _encode(self, text: str) -> np.ndarray:
        return self._words.encode_to_numpy(text, allowed_special="all", disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        found, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            # the last character of a run goes with the word that follows
            ends = run.end() == len(text) or text.startswith(tuple(self._special), run.end())
            end = run.end() if ends else run.end() - 1
            found += [self._encode(text[at:run.start()]),
                      self._whole.encode_to_numpy(text[run.start():end], disallowed_special=())]
            at = end
        return np.concatenate([*found, self._encode(text[at:])]) if found else self._encode(text)


def token_characters(text: str, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of every token; ``lengths`` holds the bytes of each id."""
    ends = np.cumsum(lengths[ids])
    starts = ends - lengths[ids]
    if text.isascii():
        return starts, ends - 1
    raw = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return character[starts], character[ends - 1]


def count_section_tokens(docs: DataFrame, vocabulary: Vocabulary, starts: str | None = None,
                         rule: str = "first") -> DataFrame:
    """``doc_id, section, start, n_chars, n_tokens, n_crossing`` for every section of every document.

    ``starts`` names a column with the ascending first characters of the
    sections, the first of them 0; without it, sections are lines. Sections
    are numbered from 0. ``n_tokens`` counts by ``rule`` (one of ``RULES``);
    ``n_crossing`` tokens of these reach into another section. The counts of a
    document add up to its tokens. NULL and empty texts have one empty section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    lengths = np.array([len(token) for token in vocabulary.token_bytes()])

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            found = []
            for doc_id, text, own in zip(batch["doc_id"], batch["text"], batch["starts"], strict=True):
                ids = encoder.encode(text)
                if own is None:
                    raw = np.frombuffer(text.encode("utf-32-le"), np.uint32)
                    own = np.concatenate(([0], np.flatnonzero(raw == 10) + 1))
                first, last = token_characters(text, ids, lengths)
                a, b = (np.searchsorted(own, x, side="right") - 1 for x in (first, last))
                owner = a if rule == "first" else b
                found.append(pd.DataFrame({
                    "doc_id": doc_id, "section": np.arange(len(own)), "start": own,
                    "n_chars": np.diff(np.append(own, len(text))),
                    "n_tokens": np.bincount(owner, minlength=len(own)),
                    "n_crossing": np.bincount(owner[a != b], minlength=len(own))}))
            if found:
                yield pd.concat(found)

    own = F.col(starts).cast("array<long>") if starts else F.lit(None).cast("array<long>")
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), own.alias("starts")).mapInPandas(
        counted, "doc_id long, section int, start long, n_chars long, n_tokens long, n_crossing long")


def count_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return count_section_tokens(read_table(spark, data_dir, "documents"), read_vocabulary(tokenizer_path()))
