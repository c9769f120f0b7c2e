"""Every operator on tables without rows and on rows with NULLs, repeats and extra columns of clashing names."""

import pytest
from pyspark.sql import functions as F

from riskframe.llm import (
    mixing,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    simhash,
    tokens,
    toxicity,
    url_filters,
    vector_neighbours,
)

LONG = "palabra " * 30_000
ROWS = [(1, "a b c d e", "x"), (1, "a b c d e", "x"), (2, None, None), (3, "", "x"), (None, "f g h i", None),
        (4, " \t\n", "y"), (5, LONG, "y"), (6, "ünï 𝒜 \n\n zwei", "y")]
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture(scope="module", params=["rows", "empty"])
def docs(spark, request):
    rows = ROWS if request.param == "rows" else []
    plain = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return plain.withColumns({c: F.lit(7) for c in ("score", "length", "bits", "copies", "size", "place", "n_chars")})


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary(tokens.tokenizer_path())


def test_one_result_per_row(spark, docs, vocabulary):
    n = docs.count()
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None), (9, 0, 1)], LABELS)
    assert simhash.near_duplicates(docs).count() == n
    assert quality_rules.judge(docs).count() == n
    assert pii.find_personal_data(docs).count() == n
    assert mixing.mix(docs).count() == n
    assert docs.select(toxicity.toxicity(F.col("text"), toxicity.train(docs, labels))).count() == n
    assert docs.select(quality_classifier.quality(F.col("text"), quality_classifier.train(docs, labels))).count() == n
    assert tokens.count_section_tokens(docs, vocabulary).where("section = 0").count() == n
    assert packing.pack(packing.token_pieces(docs, vocabulary)).where("piece = 0").count() == n


def test_filters_keep_the_columns(spark, docs):
    labels = spark.createDataFrame([], LABELS)
    for kept in (toxicity.drop_toxic(docs, labels), simhash.keep_one_per_group(docs), pii.redact_documents(docs),
                 mixing.take_mix(docs)):
        assert kept.columns == docs.columns
        assert kept.count() <= 2 * docs.count()


def test_one_document_per_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, source string")
    kept = sorted((r["doc_id"] or 0) for r in simhash.keep_one_per_group(docs).collect())
    assert kept == [0, 1, 2, 5, 6]  # 2, 3 and 4 have no words and are one group; the row without doc_id stays


def test_pages_without_url(spark):
    pages = spark.createDataFrame([(1, None, None), (1, None, None), (2, "no address", ""), (3, "", "<link>")],
                                  "page_id long, url string, html string")
    judged = url_filters.judge_urls(pages, url_filters.page_links(pages), url_filters.PAGE_RULES).collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in judged] == [("", "", None, "allow")] * 4
    assert url_filters.judge_urls(pages.limit(0), url_filters.page_links(pages), url_filters.PAGE_RULES).count() == 0


def test_vectors_that_cannot_be_compared(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], None), (4, None, 1), (5, [0.0, 0.0], 1),
            (6, [1.0, None], 1), (7, [nan, 1.0], 1), (8, [inf, 1.0], 1), (9, [1.0], 1), (10, [1.0, 0.0], 2),
            (11, [], 1), (1, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("node", F.lit(1))
    found = vector_neighbours.near_duplicate_vectors(vectors).orderBy("vec_id").collect()
    linked = [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert [tuple(r) for r in found] == linked + [(i, 0, i, True) for i in range(3, 12)]
    assert vector_neighbours.near_duplicate_vectors(vectors.limit(0)).count() == 0


def test_texts_without_an_id_of_their_own(spark):
    rows = [(None, f"text number {i} of source {i % 2} {i * 7919}", "ab"[i % 2]) for i in range(300)]
    rows += [(5, "one text of many words", "a"), (5, "quite another text with more words", "a"), (5, "one text of many words", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("row", F.lit(1))
    kept = [tuple(r) for r in simhash.keep_one_per_group(docs, distance=1).select("doc_id", "text", "source").collect()]
    assert sorted(kept, key=repr) == sorted(set(rows), key=repr)
    taken = mixing.take_mix(docs, weights=(1.0, 1.0), total=0.5)
    assert taken.columns == docs.columns
    words = {r["source"]: r["words"] for r in taken.groupBy("source").agg(F.sum(mixing.word_count(F.col("text"))).alias("words")).collect()}
    half = sum(len(text.split()) for _, text, _ in rows) / 4
    assert all(abs(words[source] - half) < 10 for source in "ab")


def test_few_labelled_texts(spark):
    docs = spark.createDataFrame([(i, "good words " * 9 if i % 2 else "bad bad " * 9) for i in range(4)], "doc_id long, text string")
    for ids in ([0, 1], [0, 1, 2, 3], [0, 2, 3]):
        labels = spark.createDataFrame([(i, i % 2, 0) for i in ids], LABELS)
        classifier = quality_classifier.train(docs.unionByName(docs), labels)
        scores = [r[0] for r in docs.select(quality_classifier.quality(F.col("text"), classifier)).collect()]
        assert all(0 <= score <= 1 for score in scores)
