"""Operators on small hand-made rows, checked against brute-force Python.

The rows include NULLs, ties, repeated rows, constant columns and empty
groups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.functions.exprs import pearson, safe_div
from riskframe.functions import tails
from riskframe.operators import cleaning, features, profile, ranking, segments


def test_safe_div_and_pearson_give_null(spark):
    df = spark.createDataFrame([(1.0, 0.0, 5.0), (2.0, 0.0, 5.0), (None, 1.0, 5.0)], "a double, b double, c double")
    row = df.agg(pearson("a", "c").alias("r_const"), pearson("a", "b").alias("r_ab")).first()
    assert row["r_const"] is None
    assert row["r_ab"] is None
    ratios = [r[0] for r in df.select(safe_div("a", "b")).collect()]
    assert ratios == [None, None, None]


def test_exact_quantiles_match_numpy(spark):
    values = [3.0, 1.0, 2.0, 2.0, None, 10.0, 7.0, 7.0, 7.0]
    rows = [("g", v) for v in values] + [("h", 4.0), ("h", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["p"]): r["q"] for r in ranking.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    vals = np.array([v for v in values if v is not None])
    for p in (0.25, 0.5, 0.75):
        assert got[("g", p)] == pytest.approx(float(np.quantile(vals, p)))
        assert got[("h", p)] == 4.0


def test_row_positions_are_a_permutation(spark):
    df = spark.range(0, 1000).select(((F.col("id") * 7919) % 1000).alias("k"))
    pos = sorted((r["k"], r["pos"]) for r in ranking.row_positions(df, ["k"], "pos").collect())
    assert [p for _, p in pos] == list(range(1000))


def test_binary_codes_fail_on_unseen_and_extra(spark):
    train = spark.createDataFrame([("Y",), ("N",), (None,)], "f string")
    codes = features.fit_binary_codes(train, ["f"])
    assert codes.codes["f"] == ("N", "Y")
    assert [r[0] for r in codes.transform(train).collect()] == [1, 0, None]
    unseen = spark.createDataFrame([("Y",), ("maybe",)], "f string")
    with pytest.raises(features.EncodingError):
        codes.transform(unseen)
    three = spark.createDataFrame([("a",), ("b",), ("c",)], "f string")
    with pytest.raises(features.EncodingError):
        features.fit_binary_codes(three, ["f"])


def test_one_hot_keeps_values_in_both_tables(spark):
    train = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "c")], "k long, c string")
    test = spark.createDataFrame([(5, "b"), (6, "a"), (7, "z")], "k long, c string")
    vocab = features.fit_one_hot(train, test, ["c"])
    assert vocab.features == ["c_a", "c_b"]
    long = {(r["k"], r["feature"]): r["indicator"] for r in features.one_hot_long(
        train, "k", features.shared_values(train, test, ["c"])).collect()}
    assert long[(3, "c_a")] == 0 and long[(3, "c_b")] == 0
    assert long[(1, "c_a")] == 1 and long[(4, "c_a")] == 0


def test_polynomial_terms():
    terms = features.polynomial_terms(["a", "b", "c", "d"], 3)
    names = [n for n, _ in terms]
    assert len(names) == 35
    assert names[:6] == ["1", "a", "b", "c", "d", "a^2"]
    assert "a^2 b" in names and "d^3" in names


def test_parse_iso_utc(spark):
    rows = [("2016-04-06T11:57:00Z",), ("2016-04-06 11:57:00",), ("2016-04-06T11:57:00",), ("2016-13-45T00:00:00",),
            ("06/04/2016",), ("2016-04-06T11:57",), (None,), ("",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(cleaning.parse_iso_utc("s").cast("string")).collect()]
    assert got[:3] == ["2016-04-06 11:57:00"] * 3
    assert got[3:] == [None] * 5


def test_count_list_items(spark):
    df = spark.createDataFrame([("France, ,en:France,",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(cleaning.count_list_items("s")).collect()] == [2, None, 0]


def _versions(spark):
    rows = [(" 1 ", "u2", "x", 10, 20), ("1", "u1", "y", 10, 20), ("1", "u3", "z", 30, 5),
            ("2", "u", "a", 1, 1), ("2", "u", "a", 1, 1), (None, "u", "n", 99, 99)]
    return spark.createDataFrame(rows, "code string, url string, creator string, created_t long, "
                                       "last_modified_t long")


def test_newest_versions(spark):
    out = {r["code"]: r for r in cleaning.newest_versions(
        _versions(spark), "code", ["code", "url", "creator", "created_t", "last_modified_t"]).collect()}
    assert set(out) == {"1", "2"}
    assert out["1"]["url"] == "u1" and out["1"]["version_count"] == 3
    assert out["2"]["version_count"] == 2


def test_upsert(spark, tmp_path):
    cols = ["code", "url", "creator", "created_t", "last_modified_t"]
    target, schema = str(tmp_path / "latest"), _versions(spark).schema

    def load(rows):
        return sorted(cleaning.upsert_newest_versions(spark, rows, target, "code", cols).collect())

    first = load(_versions(spark))
    assert first == sorted(cleaning.newest_versions(_versions(spark), "code", cols).collect())
    assert load(_versions(spark)) == first
    assert load(spark.createDataFrame([("1", "old", "w", 90, 20), (" 2", "old", "w", 0, 0)], schema)) == first
    # a load that stopped after its data, before its note, leaves the table as it was
    spark.createDataFrame(first).write.parquet(f"{target}/snapshot-9-stopped")
    newer = load(spark.createDataFrame([("1 ", "u9", "w", 40, 50), ("1", "u8", "w", 40, 21), ("3", "n", None, 1, 1)], schema))
    assert [(r["code"], r["url"], r["version_count"]) for r in newer] == [("1", "u9", 5), ("2", "u", 2), ("3", "n", 1)]


def test_range_filter_share(spark):
    df = spark.createDataFrame([(0.0, None), (100.0, 5.0), (-1.0, 1.0), (None, 101.0)], "a double, b double")
    row = cleaning.range_filter_share(df, ["a", "b"], 0.0, 100.0).first()
    assert (row["rows_before"], row["rows_after"], row["removed_pct"]) == (4, 2, 50.0)


def test_most_frequent_ties_by_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,), (None,), (None,)], "c string")
    assert cleaning.most_frequent(df, ["c"]) == {"c": "a"}


def test_missing_and_duplicates(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    row = profile.table_profile(df, "t").first()
    assert row["rows"] == 3 and row["missing_pct"] == pytest.approx(100 * 2 / 6)
    assert row["duplicate_pct"] == pytest.approx(100 / 3)
    empty = profile.table_profile(df.where("a > 5"), "t").first()
    assert empty["missing_pct"] is None and empty["duplicate_pct"] is None


def test_segment_report_with_domain(spark):
    df = spark.createDataFrame([("a", 1), ("a", 0), ("b", 0), (None, 1)], "s string, TARGET int")
    out = {r["s"]: r for r in segments.segment_report(df, "s", domain=["a", "b", "c"]).collect()}
    assert out["c"]["n"] == 0 and out["c"]["default_rate"] == 0.0
    assert out["a"]["default_rate"] == 50.0 and out["a"]["share_of_rows"] == 50.0


def _brute_knn(x, keys, k, cols):
    m = x.shape[1]
    out = x.copy()
    for i in range(len(x)):
        for c in cols:
            if not np.isnan(x[i, c]):
                continue
            cand = []
            for j in range(len(x)):
                if np.isnan(x[j, c]):
                    continue
                both = ~np.isnan(x[i]) & ~np.isnan(x[j])
                if both.sum() == 0:
                    continue
                d = math.sqrt(m / both.sum() * float(np.sum((x[i, both] - x[j, both]) ** 2)))
                cand.append((d, keys[j], x[j, c]))
            cand.sort(key=lambda t: (t[0], t[1]))
            out[i, c] = np.mean([v for _, _, v in cand[:k]]) if cand else np.nan
    return out


def test_type_helpers(spark):
    from riskframe.functions import convert_types, narrow_types, percent_label
    df = spark.createDataFrame([(1, 2.5, "3", "x"), (None, None, "4.5", None)], "a long, b double, c string, d string")
    narrow = narrow_types(df)
    assert dict(narrow.dtypes) == {"a": "int", "b": "float", "c": "string", "d": "string"}
    conv = convert_types(df, {"c": "int", "d": "double"}).collect()
    assert [r["c"] for r in conv] == [3, None] and [r["d"] for r in conv] == [None, None]
    assert [r[0] for r in df.select(percent_label("b")).collect()] == ["2.50%", None]


def test_csv_round_trip_and_listing(spark, tmp_path):
    from riskframe.sources import list_tables, read_csv_table, write_csv
    folder = tmp_path / "exports"
    folder.mkdir()
    # small made-up exports: a header row, a blank cell, a latin-1 dictionary with a leading index column
    (folder / "one.csv").write_text("id,s,x\n1,a,2.5\n2,,\n")
    (folder / "two.csv").write_text("id,s,x\n3,b,1.0\n")
    (folder / "dictionary.csv").write_bytes(",Table,Row\n0,one.csv,caf\xe9\n".encode("latin-1"))
    (folder / "notes.txt").write_text("not a table")
    assert list_tables(spark, str(folder), ".csv", exclude=["two.csv"]) == ["dictionary.csv", "one.csv"]
    one = read_csv_table(spark, str(folder / "one.csv"))
    assert sorted(tuple(r) for r in one.collect()) == [(1, "a", 2.5), (2, None, None)]
    dictionary = read_csv_table(spark, str(folder / "dictionary.csv"), encoding="ISO-8859-1", drop_index=True)
    assert dictionary.columns == ["Table", "Row"] and dictionary.first()["Row"] == "caf\u00e9"
    out = str(tmp_path / "written")
    write_csv(one, out)
    assert sorted(tuple(r) for r in read_csv_table(spark, out).collect()) == [(1, "a", 2.5), (2, None, None)]


def test_one_hot_of_exact_text_and_any_number_of_values(spark):
    values = ["a b", "A b", "x.y", "x_y", "`q", *map(str, range(10_001))]
    table = spark.createDataFrame(list(enumerate(values)), "k long, c string")
    kept = features.shared_values(table, table, ["c"])
    assert kept.count() == len(values)
    some = features.one_hot_long(table.where("k < 3"), "k", kept).where("indicator = 1").orderBy("k").collect()
    assert [r["feature"] for r in some] == ["c_a b", "c_A b", "c_x.y"]
    few = table.where("k < 5")
    wide = features.fit_one_hot(few, few, ["c"])
    assert sorted(wide.features) == ["c_A b", "c__q", "c_a b_2", "c_x_y", "c_x_y_2"]
    assert [sum(r[1:]) for r in wide.transform_wide(few).orderBy("k").collect()] == [1] * 5
    other = spark.createDataFrame([(1, "none of them")], "k long, c string")
    assert features.one_hot_long(table, "k", features.shared_values(table, other, ["c"])).count() == 0


def test_tails_of_extreme_statistics():
    # closed forms: chi-square with 2 degrees of freedom, F with 2 degrees above
    for x in (1e-9, 0.5, 3.0, 150.0, 1400.0):
        assert tails.chi2_upper_tail(x, 2) == pytest.approx(math.exp(-x / 2), rel=1e-10)
        for d2 in (1, 7, 60, 300_000):
            assert tails.f_upper_tail(x, 2, d2) == pytest.approx((1 + 2 * x / d2) ** (-d2 / 2), rel=1e-8)
    assert 0 < tails.f_upper_tail(40.0, 7, 300_000) < 1e-30
    assert tails.chi2_upper_tail(0.0, 3) == 1.0
    assert tails.chi2_upper_tail(1.0, 1) == pytest.approx(math.erfc(math.sqrt(0.5)), rel=1e-10)


def test_describe_of_an_empty_table(spark):
    rows = spark.createDataFrame([], "a double, b int")
    assert {(r["column_name"], r["n"], r["q50"]) for r in profile.describe(rows).collect()} == {("a", 0, None), ("b", 0, None)}


@pytest.mark.parametrize("small_group", [0, 10**6])
def test_values_at_with_and_without_brackets(spark, monkeypatch, small_group):
    """Long values, ties and NULLs; a bracket must hold its position for any size of group."""
    monkeypatch.setattr(ranking, "_SMALL_GROUP", small_group)
    rng = np.random.default_rng(8)
    values = np.concatenate([rng.integers(-2**62, 2**62, 60_000), np.full(30_000, 2**61 + 1), np.arange(50_000)])
    table = spark.createDataFrame([(int(v),) for v in rng.permutation(values)] + [(None,)] * 5, "v long")
    at = [0, 1, 46_666, 69_999, 70_000, 100_001, len(values) - 1]
    found = ranking.values_at(table, [], "v", [(i / (len(values) - 1), F.lit(i)) for i in at]).orderBy("which").collect()
    assert [r["value"] for r in found] == np.sort(values)[at].tolist()


def test_distinct_rows_tell_nulls_apart(spark):
    rows = spark.createDataFrame([(1, None), (None, 1), (1, None), (None, None), (1, 1)], "a int, b int")
    assert profile.distinct_row_count(rows).first()[0] == 4


def test_versions_without_a_time_are_older_and_load_once(spark, tmp_path):
    schema = "code string, last_modified_t long, created_t long, url string"
    columns = ["code", "last_modified_t", "created_t", "url"]
    rows = spark.createDataFrame([("a", None, 1, "u"), ("b", None, None, "v"), ("b", 5, None, "w")], schema)
    for _ in range(2):
        merged = cleaning.upsert_newest_versions(spark, rows, str(tmp_path / "table"), "code", columns)
        assert sorted(tuple(r) for r in merged.collect()) == [("a", None, 1, "u", 1), ("b", 5, None, "w", 2)]
    dated = spark.createDataFrame([("a", 3, 1, "x")], schema)
    merged = cleaning.upsert_newest_versions(spark, dated, str(tmp_path / "table"), "code", columns)
    assert sorted(tuple(r) for r in merged.collect())[0] == ("a", 3, 1, "x", 2)


def test_approximate_quartiles_of_a_table_without_rows(spark):
    empty = spark.createDataFrame([], "a int, b double, c string")
    assert sorted(tuple(r) for r in profile.approx_quartiles(empty).collect()) == [("a", 0, None, None, None), ("b", 0, None, None, None)]


@pytest.mark.parametrize("margin", [0.005, -0.2])
def test_medians_without_a_fold(spark, monkeypatch, margin):
    """Also where the brackets miss the medians, which a negative margin brings about."""
    monkeypatch.setattr(ranking, "_SKETCH_MARGIN", margin)
    rng = np.random.default_rng(5)
    n = 9000
    columns = {"wide": rng.normal(size=n), "ties": rng.integers(0, 3, n).astype(float), "one_fold": rng.normal(size=n),
               "empty": np.full(n, np.nan), "ends": rng.choice([-np.inf, 1.0, np.inf], n, p=[0.3, 0.4, 0.3])}
    fold = rng.choice([1, 2, 3], n, p=[0.7, 0.2, 0.1])
    columns["wide"][rng.random(n) < 0.4] = np.nan
    columns["one_fold"][fold != 2] = np.nan
    rows = [(int(f), *[None if np.isnan(x) else float(x) for x in v]) for f, *v in zip(fold, *columns.values(), strict=True)]
    df = spark.createDataFrame(rows, "fold int, " + ", ".join(f"{c} double" for c in columns)).repartition(4)
    got = {(r["held_out"], r["column_name"]): r["q"]
           for r in ranking.medians_without_fold(df, list(columns), "fold", [1, 2, 3, 4]).collect()}
    want = {}
    for f in (1, 2, 3, 4):
        for c, v in columns.items():
            kept = v[(fold != f) & ~np.isnan(v)]
            if kept.size:
                want[f, c] = float(np.median(kept))
    assert got == pytest.approx(want, rel=1e-12)


def test_medians_without_a_fold_of_an_empty_table(spark):
    df = spark.createDataFrame([], "fold int, a double")
    assert ranking.medians_without_fold(df, ["a"], "fold", [1, 2]).collect() == []
