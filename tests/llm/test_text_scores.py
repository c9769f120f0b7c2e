"""Scorers by held-out accuracy, statistics and spans by brute force."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from riskframe.llm import labelled, pii, quality_classifier, quality_rules, toxicity, url_filters


@pytest.fixture(scope="module")
def corpus():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize(("module", "label", "precision", "recall"),
                         [(toxicity, "toxic", 0.9, 0.8), (quality_classifier, "quality", 0.95, 0.95)])
def test_held_out_accuracy(spark, corpus, module, label, precision, recall):
    truth = spark.read.parquet(f"{corpus}/labels.parquet")
    scored = module.score_documents(spark, corpus).where("held_out").join(truth, "doc_id")
    counts = {(r["predicted"], r[label]): r["count"] for r in scored.groupBy("predicted", label).count().collect()}
    hit = counts[1, 1]
    assert hit / (hit + counts.get((1, 0), 0)) >= precision
    assert hit / (hit + counts.get((0, 1), 0)) >= recall


def test_disguised_words_and_exceptions():
    # made-up texts; "grumble" stands for a word of abuse
    lexicon = toxicity.Lexicon({toxicity.folded("grumble").strip(): 3.0}, (toxicity.folded("grumble bee").strip(),))
    automaton = toxicity._automaton(lexicon)
    for text in ("such a GRUMBLE!", "(grum61e".replace("6", "b"), "ｇｒｕｍｂｌｅ", "grυmblе here", "grúmbles"):
        assert len(toxicity.hits(toxicity.folded(text), automaton)) == 1, text
    for text in ("a grumble bee", "engrumble", "", "grum ble"):
        assert toxicity.hits(toxicity.folded(text), automaton) == [], text


def test_phrases_that_excuse_a_word_are_learned(spark):
    # made-up texts; "grumble" stands for a word of abuse, which the name of an insect holds too
    insult, insect = "you grumble so much number {}", "look at the grumble bee number {}"
    rows = [(i, (insult if i % 2 else insect if i % 10 == 0 else "a harmless text number {}").format(i), i % 2) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(labelled.labelled_sample(docs.drop("toxic"), docs.drop("text"), "toxic", 500))
    assert "grumble" not in lexicon.exceptions
    automaton = toxicity._automaton(lexicon)
    assert toxicity.hits(toxicity.folded("see the grumble bee fly"), automaton) == []
    assert toxicity.hits(toxicity.folded("see you grumble on"), automaton) != []


def test_labelled_texts_without_words(spark):
    docs = spark.createDataFrame([(i, " " * i) for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, toxic int")
    lexicon = toxicity.train(docs, labels)
    assert lexicon.weights == {}
    assert docs.where(toxicity.toxicity(F.col("text"), lexicon).between(0, 1)).count() == 20


def test_rules_separate_labelled_texts(spark, corpus):
    """No label is used, yet the verdicts agree with them on texts of some length."""
    truth = spark.read.parquet(f"{corpus}/labels.parquet")
    judged = quality_rules.judge_documents(spark, corpus).where("not base_failed").join(truth, "doc_id")
    counts = {(r["quality_1"], r["kept"]): r["count"] for r in judged.groupBy(
        truth["quality"].alias("quality_1"), "kept").count().collect()}
    assert counts[1, True] / (counts[1, True] + counts.get((1, False), 0)) > 0.98
    assert counts[0, False] / (counts[0, False] + counts.get((0, True), 0)) > 0.95


def test_text_statistics(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a ", "b ", "cc\n", "D! ", "\n", "é|", "#\t", "x y z u v w p q "]) for _ in range(n))
             for n in range(0, 120, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)),
                len(repeated))

    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = quality_rules.text_statistics(docs).select("doc_id", *columns).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == [expected(t) for t in texts]


def test_accuracies_are_recovered():
    rng = random.Random(2)
    on_good, on_bad, counts = (0.95, 0.9, 0.97, 0.93), (0.2, 0.4, 0.1, 0.5), Counter()
    for _ in range(40_000):
        share = on_good if rng.random() < 0.7 else on_bad
        counts["".join("-" if rng.random() < 0.1 else "g" if rng.random() < p else "b" for p in share)] += 1
    found = quality_rules.estimate_accuracies(sorted(counts.items()), 4)
    assert found.prior == pytest.approx(0.7, abs=0.03)
    assert found.on_good == pytest.approx(on_good, abs=0.03)
    assert found.on_bad == pytest.approx(on_bad, abs=0.08)  # pseudo-counts pull them up


def test_base_spans_match_plain_patterns():
    # made-up fragments of addresses and numbers in random order
    parts = ["a@b.co", "x", ".", "@", "-", " ", "1.2.3.4", "300", "+1 (20) 555-0100", "4111 1111 1111 1111", "é", "7", "("]
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(9)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        expected = []
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if {"email": True, "ip": all(int(x) < 256 for x in re.findall("[0-9]+", m[0])),
                        "card": 16 <= len(digits) <= 19 and pii.luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                    expected.append((kind, *m.span()))
        assert [tuple(s) for s in pii.find_base(text)] == expected, text


def test_checksums_and_context():
    # made-up account number and key
    assert pii.redact("pay GB82 WEST 1234 5698 7654 32 now") == "pay <iban> now"
    assert pii.redact("pay GB83 WEST 1234 5698 7654 32 now") == "pay GB83 WEST 1234 5698 7654 32 now"
    key = "0123456789abcdef0123456789abcdef"
    assert pii.redact(f"token = {key}, sha {'z' * 60} {key}") == f"token = <secret>, sha {'z' * 60} {key}"
    assert pii.redact("write to me@example.com!") == "write to <email>!"


def test_account_numbers_before_capitals_and_numbers():
    # made-up account numbers and sentences
    for account in ("AT61 1904 3002 3457 3201", "AT611904300234573201", "ES91 2100 0418 4502 0005 1332", "BE68 5390 0754 7034"):
        for after in (" BIC", " EUR 20", " 2024", " PAID 2024 BIC", " BICOFABANK"):
            assert pii.redact(f"to {account}{after}") == f"to <iban>{after}"
    assert pii.redact("AT61 1904 3002 3457 3201 BE68 5390 0754 7034") == "<iban> <iban>"
    assert pii.redact("REF AB12 2024 2025 ES91 2100 0418 4502 0005 1332 BIC") == "REF AB12 2024 2025 <iban> BIC"


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000 + "@", "1" * 300_000, "1." * 150_000, "+" * 300_000, "+1" + "(" * 300_000, "a1" * 150_000,
                 "AB12 " * 60_000):
        pii.redact(text)


def test_url_rules_and_aliases(spark):
    pages = spark.createDataFrame([
        (1, "http://Blog.example.com/en/x?q=1#a"), (2, "https://www.example.com/en/"), (3, "https://other.org/mirror"),
        (4, "https://third.org/copy"), (5, "http://a.net/es/1"), (6, "http://notnet/es/1"), (7, "http://example.com/e"),
        (8, "https://fourth.org/?to=1"), (9, "https://fourth.org/")], "page_id long, url string")
    links = spark.createDataFrame([
        ("https://other.org/mirror#top", "http://blog.example.com/en/x?q=1"), ("https://third.org/copy", "http://other.org/mirror"),
        ("https://fourth.org/?to=1", "http://a.net/es/1"), ("https://fourth.org/?to=1", "https://www.example.com/en/")],
        "from_url string, to_url string")
    judged = url_filters.judge_urls(pages, links, url_filters.PAGE_RULES).orderBy("page_id").collect()
    assert [(r["host"], r["rule"], r["verdict"]) for r in judged] == [
        ("blog.example.com", "example.com/en/", "block"), ("www.example.com", "www.example.com/en/", "allow"),
        ("other.org", None, "block"), ("third.org", None, "block"), ("a.net", "net/es/", "block"), ("notnet", None, "allow"),
        ("example.com", "com/", "allow"), ("fourth.org", None, "allow"), ("fourth.org", None, "allow")]


def test_links_in_pages(spark):
    html = ('<head><link href="/a" rel="canonical"><META http-equiv=Refresh content="0; url=https://x.org/b">')
    pages = spark.createDataFrame([(1, "http://x.org/c", html), (2, "http://x.org/d", "<p>")], "page_id long, url string, html string")
    assert [tuple(r) for r in url_filters.page_links(pages).collect()] == [
        ("http://x.org/c", "http://x.org/a"), ("http://x.org/c", "https://x.org/b")]


def test_sample_is_bounded(spark):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    sample = labelled.labelled_sample(docs, labels, "toxic", 30)
    assert sample.texts.count() == 60
    assert sample.weights == {0: 400 / 30, 1: 100 / 30}
