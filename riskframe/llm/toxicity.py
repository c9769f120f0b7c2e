"""Toxicity scores from a weighted lexicon.

Writers disguise abuse with look-alike letters and digits, so texts and
lexicon are folded to plain letters first. One Aho-Corasick pass then finds
every lexicon entry at the start of a word, and every exception phrase, which
excuses the entries inside it. The sum of weights over the text's length
becomes a probability.

The lexicon is learned from labelled documents: word beginnings that occur far
more often in toxic than in harmless ones. Words that begin alike but were seen in
harmless documents only are learned as exceptions.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.labelled import Logistic, Sample, fit_logistic, fold, labelled_sample
from riskframe.sources import read_table

#: Labelled documents per class that the lexicon is learned from, at most.
TRAINING_DOCUMENTS = 4000
HELD_OUT_FOLDS, HELD_OUT_FOLD = 3, 1
TOXIC_FROM = 0.7
ENTRY_LETTERS = range(3, 11)
MIN_TOXIC_DOCUMENTS = 4
MIN_LOG_ODDS = 2.5
#: Log odds times toxic documents that an entry needs; less comes about by chance among so many beginnings.
MIN_EVIDENCE = 15
MIN_EXCEPTION_DOCUMENTS = 3
EXCEPTION_WORDS = 3
#: Words added to a text's length, so that one hit in a short text is no certainty.
LENGTH_OFFSET = 10

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("авекмнорстухіјѕԁɡαεικνορτυχ", "abekmhopctyxijsdgaeiknoptux", strict=True))
#: Digits and signs written for letters; l and i are one letter, as 1 stands for both.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "l": "i"}


class Lexicon(NamedTuple):
    """Folded word beginnings with their weights, folded phrases that excuse them, and the calibration."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    calibration: Logistic | None = None


def _folding_table() -> dict[int, str]:
    table = {}
    # Latin letters with marks, full-width forms and mathematical alphabets fold to their base letter
    for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF01, 0xFF5F), *range(0x1D400, 0x1D800)):
        table[code] = unicodedata.normalize("NFKD", chr(code))[0].lower()
    table |= {ord(c): " " for c in map(chr, range(128)) if not c.isalnum()}
    table |= {code: SUBSTITUTES.get(c, c) for code, c in table.items()}
    table |= {ord(c): SUBSTITUTES.get(to, to) for c, to in {**HOMOGLYPHS, **SUBSTITUTES}.items()}
    return table


_FOLDING = _folding_table()


def folded(text: str) -> str:
    """Lower-case words of plain letters, each after one space."""
    return " " + " ".join(text.lower().translate(_FOLDING).split())


def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.weights.items():
        found.add_word(" " + entry, (len(entry), weight))
    for phrase in lexicon.exceptions:
        # whole phrases only: the space after them is part of the pattern
        found.add_word(" " + phrase + " ", (len(phrase) + 1, None))
    if len(found):
        found.make_automaton()
    return found


def hits(text: str, automaton: ahocorasick.Automaton) -> list[tuple[int, float]]:
    """``(start, weight)`` of the entries in a folded text, without those inside an exception phrase."""
    if not len(automaton):
        return []
    starts, excused = {}, []
    for end, (length, weight) in automaton.iter(text + " "):
        start = end - length + 1
        if weight is None:
            excused.append((start, end))
        else:
            starts[start] = max(weight, starts.get(start, 0.0))
    excused.sort()
    kept, phrase, excused_to = [], 0, 0
    for start, weight in sorted(starts.items()):
        while phrase < len(excused) and excused[phrase][0] <= start:
            excused_to = max(excused_to, excused[phrase][1])
            phrase += 1
        if start >= excused_to:
            kept.append((start, weight))
    return kept


def _features(texts: pd.Series, automaton: ahocorasick.Automaton) -> np.ndarray:
    rows = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        plain = folded(text or "")
        total = sum(w for _, w in hits(plain, automaton))
        rows[i] = total / (plain.count(" ") + LENGTH_OFFSET), total > 0
    rows[:, 0] = np.log1p(100 * rows[:, 0])
    return rows


def _entry_counts(sample: Sample) -> DataFrame:
    """How often words of the sample begin with an entry: ``harmless, toxic`` uses and toxic ``documents``.

    A document that uses an entry n times counts log2(1 + n), so that one that repeats a word does not decide.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            uses: tuple[Counter, Counter] = Counter(), Counter()
            documents: Counter = Counter()
            for text, label in zip(batch["text"], batch["label"], strict=True):
                own: Counter = Counter()
                for word, n in Counter(folded(text).split()).items():
                    own.update({word[:letters]: n for letters in ENTRY_LETTERS if letters <= len(word)})
                uses[label].update({entry: math.log2(1 + n) for entry, n in own.items()})
                if label:
                    documents.update(own.keys())
            names = list(uses[0].keys() | uses[1].keys())
            if names:
                yield pd.DataFrame({"entry": names, "harmless": [float(uses[0][n]) for n in names],
                                    "toxic": [float(uses[1][n]) for n in names],
                                    "documents": [documents[n] for n in names]})

    return (sample.texts.mapInPandas(counted, "entry string, harmless double, toxic double, documents long")
            .groupBy("entry").agg(*[F.sum(c).alias(c) for c in ("harmless", "toxic", "documents")]))


def _choose_entries(counts: DataFrame, harmless: int, toxic: int) -> dict[str, float]:
    """The strongest of the entries that contain each other, longest first among equals."""
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("harmless") + 0.5) / (harmless + 1))
    evidence = F.col("documents") * F.col("odds")
    found = (counts.where(F.col("documents") >= MIN_TOXIC_DOCUMENTS).withColumn("odds", odds)
             .where((F.col("odds") >= MIN_LOG_ODDS) & (evidence >= MIN_EVIDENCE))
             .select(evidence.alias("evidence"), "entry", "odds").collect())
    chosen: dict[str, float] = {}
    beginnings: set[str] = set()
    for _, _, entry, weight in sorted(((r["evidence"], len(r["entry"]), r["entry"], r["odds"]) for r in found), reverse=True):
        if entry not in beginnings and not any(entry[:n] in chosen for n in range(1, len(entry))):
            chosen[entry] = weight
            beginnings.update(entry[:n] for n in range(1, len(entry)))
    return chosen


def learn_lexicon(sample: Sample | None, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Lexicon and calibration from a labelled sample; ``exceptions`` are added as they are.

    Without a sample the lexicon is empty and every score is 0.
    """
    given = tuple(folded(p).strip() for p in exceptions)
    if sample is None:
        return Lexicon({}, given)
    sizes = {r["label"]: r["count"] for r in sample.texts.groupBy("label").count().collect()}
    chosen = _choose_entries(_entry_counts(sample), sizes[0], sizes[1])
    lexicon = Lexicon(chosen, (*given, *_harmless_phrases(sample, chosen)))
    rows = sample.texts.mapInPandas(_measured(lexicon), "density double, any_hit double, label int").collect()
    data = np.array([tuple(r) for r in rows])
    weight = np.where(data[:, 2] == 1, sample.weights[1], sample.weights[0])
    return lexicon._replace(calibration=fit_logistic(data[:, :2], data[:, 2], weight))


def _measured(lexicon: Lexicon) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(lexicon)
        for batch in batches:
            rows = _features(batch["text"], automaton)
            yield pd.DataFrame({"density": rows[:, 0], "any_hit": rows[:, 1], "label": batch["label"]})

    return measured


def _harmless_phrases(sample: Sample, entries: dict[str, float]) -> list[str]:
    """Phrases around words that begin with an entry, found in several harmless documents but in no toxic one.

    They have up to ``EXCEPTION_WORDS`` words; a longer phrase is left out if a shorter one inside it will do.
    """
    lexicon = Lexicon(entries, ())

    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(lexicon)
        for batch in batches:
            phrases, labels = [], []
            for text, label in zip(batch["text"], batch["label"], strict=True):
                plain = folded(text)
                words, own = plain.split(), set()
                for at in {plain.count(" ", 0, start) - plain.startswith(" ") for start, _ in hits(plain, automaton)}:
                    own |= {" ".join(words[a:b]) for a in range(max(0, at - EXCEPTION_WORDS + 1), at + 1)
                            for b in range(at + 1, min(a + EXCEPTION_WORDS, len(words)) + 1)}
                phrases += own
                labels += [label] * len(own)
            if phrases:
                yield pd.DataFrame({"phrase": phrases, "label": labels})

    found = (sample.texts.mapInPandas(matched, "phrase string, label int").groupBy("phrase")
             .agg(F.sum("label").alias("toxic"), F.count("*").alias("documents"))
             .where((F.col("toxic") == 0) & (F.col("documents") >= MIN_EXCEPTION_DOCUMENTS)))
    chosen: set[str] = set()
    for words in sorted((r["phrase"].split(" ") for r in found.collect()), key=len):
        inside = (" ".join(words[a:b]) for a in range(len(words)) for b in range(a + 1, len(words) + 1))
        if chosen.isdisjoint(inside):
            chosen.add(" ".join(words))
    return sorted(chosen)


def toxicity(text: Column, lexicon: Lexicon) -> Column:
    """Probability (0 to 1) that a text is toxic; NULL and empty texts are scored as texts without a hit."""

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(lexicon)
        for texts in parts:
            if lexicon.calibration is None:
                yield pd.Series(np.zeros(len(texts)))
            else:
                yield pd.Series(lexicon.calibration.probability(_features(texts, automaton)))

    return score(text)


def train(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Lexicon from the labelled documents outside the held-out fold."""
    known = labels.where(fold(F.col("doc_id"), HELD_OUT_FOLDS) != HELD_OUT_FOLD)
    return learn_lexicon(labelled_sample(docs, known, "toxic", TRAINING_DOCUMENTS))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = train(docs, read_table(spark, data_dir, "labels"))
    held_out = F.coalesce(fold(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT_FOLD, F.lit(False))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic; the lexicon is learned from ``docs`` and ``labels``."""
    return docs.where(toxicity(F.col("text"), train(docs, labels)) < TOXIC_FROM)
