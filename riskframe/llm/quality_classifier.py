"""Text quality by compression.

Two zstandard dictionaries are trained, one on texts labelled good and one on
texts labelled bad. A text that the good dictionary compresses better
resembles the good texts. The difference of the two sizes over the text's
length, with the size that remains, becomes a calibrated probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.labelled import Logistic, fit_logistic, fold, labelled_sample
from riskframe.sources import read_table

#: Labelled documents per class that the dictionaries are trained on, at most.
TRAINING_DOCUMENTS = 3000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 5, 0
GOOD_FROM = 0.3
DICTIONARY_BYTES = 110_000
#: Bytes compressed at once, so that in long texts the dictionary still counts, not the text before.
CHUNK_BYTES = 1024
LEVEL = 3


class Classifier(NamedTuple):
    """Trained dictionaries as bytes, and the calibration."""

    good: bytes
    bad: bytes
    calibration: Logistic


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def size_features(texts: pd.Series, good: bytes, bad: bytes) -> np.ndarray:
    """Per text: (size with the bad - size with the good dictionary) / length, and the smaller size / length."""
    return _sizes(texts, _compressor(good), _compressor(bad))


def _sizes(texts: pd.Series, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    rows = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        if raw:
            chunks = _chunks(raw)
            sizes = [sum(len(c.compress(chunk)) for chunk in chunks) for c in (good, bad)]
            rows[i] = (sizes[1] - sizes[0]) / len(raw), min(sizes) / len(raw)
    return rows


def _chunks(raw: bytes) -> list[bytes]:
    return [raw[at:at + CHUNK_BYTES] for at in range(0, len(raw), CHUNK_BYTES)]


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [chunk for raw in texts for chunk in _chunks(raw)]).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts) or b" " * 8


def train(docs: DataFrame, labels: DataFrame) -> Classifier | None:
    """Classifier from the labelled documents outside the held-out fold; None without both labels.

    Dictionaries come from half of the sample and the calibration from the
    other half: texts in a dictionary would compress too well.
    """
    known = labels.where(fold(F.col("doc_id"), HELD_OUT_FOLDS) != HELD_OUT_FOLD)
    sample = labelled_sample(docs, known, "quality", TRAINING_DOCUMENTS)
    if sample is None:
        return None

    rows = sample.texts.where("half = 1").select("text", "label").collect()
    good, bad = (_dictionary([r["text"].encode() for r in rows if r["label"] == label]) for label in (1, 0))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = size_features(batch["text"], good, bad)
            yield pd.DataFrame({"difference": x[:, 0], "size": x[:, 1], "label": batch["label"]})

    # a class with one text has it in both uses
    alone = F.count("*").over(Window.partitionBy("label")) == 1
    others = sample.texts.withColumn("alone", alone).where("half = 0 or alone").drop("alone")
    rows = others.mapInPandas(
        measured, "difference double, size double, label int").collect()
    data = np.array([tuple(r) for r in rows], float).reshape(-1, 3)
    weight = np.where(data[:, 2] == 1, sample.weights[1], sample.weights[0])
    return Classifier(good, bad, fit_logistic(data[:, :2], data[:, 2], weight))


def quality(text: Column, classifier: Classifier | None) -> Column:
    """Probability (0 to 1) that a text is good; NULL counts as empty; 0.5 for all without a classifier."""
    if classifier is None:
        return F.lit(0.5)

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        good, bad = _compressor(classifier.good), _compressor(classifier.bad)
        for texts in parts:
            yield pd.Series(classifier.calibration.probability(_sizes(texts, good, bad)))

    return score(text)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    docs = read_table(spark, data_dir, "documents")
    classifier = train(docs, read_table(spark, data_dir, "labels"))
    held_out = F.coalesce(fold(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT_FOLD, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(F.col("text"), classifier).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
