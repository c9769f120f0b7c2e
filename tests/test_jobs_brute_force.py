"""Jobs without an SQL statement, checked against brute-force pandas/numpy
computations on the same small tables (or against their stated properties)."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframe.functions.tails import chi2_upper_tail, f_upper_tail
from riskframe.plans import food, history, model, profiling


def _train(table_dir: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(table_dir, "application_train.parquet"))


def test_distribution_tails_closed_forms():
    # chi-square with 2 degrees of freedom: exp(-x/2); F(2, d): (1 + 2f/d)^(-d/2)
    assert chi2_upper_tail(3.0, 2) == pytest.approx(math.exp(-1.5), rel=1e-10)
    assert f_upper_tail(1.7, 2, 9) == pytest.approx((1 + 2 * 1.7 / 9) ** (-4.5), rel=1e-10)


def test_approx_counts_and_quartiles(spark, table_dir):
    pdf = pd.read_parquet(os.path.join(table_dir, "installments_payments.parquet"))
    got = {r["column_name"]: r for r in profiling.approx_distinct_counts(spark, table_dir).collect()}
    for c in pdf.columns:
        exact = pdf[c].nunique(dropna=True)
        assert got[c]["n_nonnull"] == pdf[c].notna().sum()
        if exact < 1000:
            assert got[c]["approx_distinct"] == exact
        else:
            assert abs(got[c]["approx_distinct"] - exact) <= 0.05 * exact
    quart = {r["column_name"]: r for r in profiling.approx_numeric_quartiles(spark, table_dir).collect()}
    for c, r in quart.items():
        vals = np.sort(pdf[c].dropna().to_numpy(dtype=float))
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            lo = np.searchsorted(vals, r[name], side="left")
            hi = np.searchsorted(vals, r[name], side="right")
            target = p * len(vals)
            assert lo - 0.001 * len(vals) - 1 <= target <= hi + 0.001 * len(vals) + 1


def test_nutrient_pca_matches_numpy(spark, table_dir):
    pdf = pd.read_parquet(os.path.join(table_dir, "food_products.parquet"))[food.PCA_COLUMNS].dropna()
    corr = np.corrcoef(pdf.to_numpy(dtype=float), rowvar=False)
    vals = np.sort(np.linalg.eigvalsh(corr))[::-1]
    got = food.nutrient_pca(spark, table_dir).toPandas()
    eig = got.groupby("component")["eigenvalue"].first().sort_index().to_numpy()
    assert np.allclose(eig, vals, rtol=1e-8)
    assert got.groupby("component")["loading"].apply(lambda v: float((v ** 2).sum())).to_numpy() == pytest.approx(1.0)
    assert got["cumulative_ratio"].max() == pytest.approx(1.0)


def _centred_ols(a: np.ndarray, y: np.ndarray):
    xm, ym = a.mean(axis=0), y.mean()
    beta = np.linalg.lstsq(a - xm, y - ym, rcond=None)[0]
    return lambda b: ym + (b - xm) @ beta


@pytest.mark.parametrize("rule", ["mean", "median"])
def test_imputer_cv_matches_numpy(spark, small_dir, rule):
    table, feats = model.model_table(*model._apps(spark, small_dir))
    pdf = table.toPandas().sort_values("SK_ID_CURR")
    x = pdf[feats].to_numpy(dtype=float, na_value=np.nan)
    y = pdf["TARGET"].to_numpy(dtype=float)
    fold = pdf["fold"].to_numpy()
    job = model.mean_imputer_cv if rule == "mean" else model.median_imputer_cv
    got = {r["fold"]: r["mse"] for r in job(spark, small_dir).collect()}
    want = []
    for f in range(1, 6):
        tr, te = fold != f, fold == f
        with np.errstate(all="ignore"):
            stat = np.nanmean(x[tr], axis=0) if rule == "mean" else np.nanmedian(x[tr], axis=0)
        keep = ~np.isnan(stat)
        a = np.where(np.isnan(x[tr]), stat, x[tr])[:, keep]
        b = np.where(np.isnan(x[te]), stat, x[te])[:, keep]
        want.append(float(np.mean((y[te] - _centred_ols(a, y[tr])(b)) ** 2)))
        assert got[f] == pytest.approx(want[-1], rel=1e-6)
    assert got[0] == pytest.approx(float(np.mean([got[f] for f in range(1, 6)])))


def test_predict_default_test_matches_numpy(spark, small_dir):
    train = _train(small_dir)
    test = pd.read_parquet(os.path.join(small_dir, "application_test.parquet"))
    cols = [c for c in train.select_dtypes("number").columns if c not in ("SK_ID_CURR", "TARGET") and c in test]
    med = train[cols].median()
    cols = [c for c in cols if not math.isnan(med[c])]
    predict = _centred_ols(train[cols].fillna(med).to_numpy(dtype=float), train["TARGET"].to_numpy(dtype=float))
    want = predict(test[cols].fillna(med).to_numpy(dtype=float))
    got = model.predict_default_test(spark, small_dir).toPandas().set_index("SK_ID_CURR").loc[test["SK_ID_CURR"]]
    assert np.allclose(got["score"].to_numpy(), want, rtol=1e-6, atol=1e-8)


def test_polynomial_correlations_match_numpy(spark, table_dir):
    pdf = _train(table_dir)
    x = pdf[model.POLY_COLUMNS].astype(float)
    x = x.fillna(x.median())
    got = {r["column_name"]: r["r"] for r in model.polynomial_target_correlations(spark, table_dir).collect()}
    from riskframe.operators.features import polynomial_terms
    y = pdf["TARGET"].to_numpy(dtype=float)
    for name, powers in polynomial_terms(model.POLY_COLUMNS, 3):
        col = np.prod([x[c].to_numpy() ** p for c, p in zip(model.POLY_COLUMNS, powers)], axis=0)
        if np.std(col) == 0:
            assert got[name] is None
        else:
            assert got[name] == pytest.approx(np.corrcoef(col, y)[0, 1], rel=1e-6, abs=1e-9)


def test_knn_impute_matches_brute_force(spark, small_dir):
    pdf = _train(small_dir)
    x = np.column_stack([pdf[c].to_numpy(dtype=float) for c in model.KNN_SCORES]
                        + [np.abs(pdf["DAYS_BIRTH"].to_numpy(dtype=float)) / 365.0])
    keys = pdf["SK_ID_CURR"].to_numpy()
    want = x[:, :3].copy()
    for i in range(len(x)):
        for c in range(3):
            if not np.isnan(x[i, c]):
                continue
            cand = []
            for j in range(len(x)):
                both = ~np.isnan(x[i]) & ~np.isnan(x[j])
                if np.isnan(x[j, c]) or both.sum() == 0:
                    continue
                cand.append((math.sqrt(4 / both.sum() * float(np.sum((x[i, both] - x[j, both]) ** 2))), keys[j],
                             x[j, c]))
            cand.sort(key=lambda t: (t[0], t[1]))
            want[i, c] = np.mean([v for _, _, v in cand[:5]]) if cand else np.nanmean(x[:, c])
    got = model.knn_impute(spark, small_dir).toPandas().set_index("SK_ID_CURR").loc[keys][model.KNN_SCORES]
    assert np.allclose(got.to_numpy(dtype=float), want)


def test_clean_food_products_properties(spark, table_dir):
    raw = pd.read_parquet(os.path.join(table_dir, "food_products.parquet"))
    cleaned, report = food.clean_food_products_with_report(spark, table_dir, k=5)
    out = cleaned.toPandas()
    assert list(out.columns) == food.CLEAN_COLUMNS
    assert not out.isna().any().any()
    for c in food.GRAM_NUTRIENTS:
        assert out[c].between(0, 100).all()
    assert out["countries_fr"].str.contains("France", regex=False).all()
    rep = report.first()
    assert rep["rows_start"] == len(raw) and rep["rows_end"] == len(out)
    kept = raw.dropna(subset=food.REQUIRED_FIELDS)
    kept = kept[kept["countries_fr"].fillna("").str.contains("France", regex=False)]
    complete = kept.dropna(subset=food.GRAM_NUTRIENTS)
    inside = complete[complete[food.GRAM_NUTRIENTS].apply(lambda s: s.between(0, 100)).all(axis=1)]
    # rows complete in the checked columns are kept or dropped by their own values
    assert len(out.merge(inside[["code", "url"]].drop_duplicates(), on=["code", "url"])) >= len(
        inside[["code", "url"]].drop_duplicates())


def test_food_k_choice_has_one_best(spark, table_dir):
    rows = food.food_knn_k_choice(spark, table_dir).collect()
    assert [r["k"] for r in sorted(rows, key=lambda r: r["k"])] == food.K_GRID
    assert sum(r["best"] for r in rows) == 1
    best = [r for r in rows if r["best"]][0]
    assert best["rmse"] == min(r["rmse"] for r in rows)


def test_one_hot_width_matches_vocabulary(spark, small_dir):
    enc = model.encode_train_test(spark, small_dir)
    assert enc.where(F.col("is_test")).where(F.col("TARGET").isNotNull()).count() == 0
    long = model.one_hot_encoding(spark, small_dir)
    features = {r["feature"] for r in long.select("feature").distinct().collect()}
    assert features <= set(enc.columns)


def _knn_fill(x_rows, x_donors, key_rows, key_donors, k):
    m = x_rows.shape[1]
    out = x_rows.copy()
    col_means = np.nanmean(x_donors, axis=0)
    for i in range(len(x_rows)):
        for c in np.flatnonzero(np.isnan(x_rows[i])):
            cand = []
            for j in range(len(x_donors)):
                if np.isnan(x_donors[j, c]):
                    continue
                both = ~np.isnan(x_rows[i]) & ~np.isnan(x_donors[j])
                if both.sum() == 0:
                    continue
                d = math.sqrt(m / both.sum() * float(np.sum((x_rows[i, both] - x_donors[j, both]) ** 2)))
                cand.append((d, key_donors[j], x_donors[j, c]))
            cand.sort(key=lambda t: (t[0], t[1]))
            out[i, c] = np.mean([v for _, _, v in cand[:k]]) if cand else col_means[c]
    return out


def test_knn_imputer_cv_matches_brute_force(spark, small_dir):
    table, feats = model.model_table(*model._apps(spark, small_dir))
    pdf = table.toPandas().sort_values("SK_ID_CURR")
    x = pdf[feats].to_numpy(dtype=float, na_value=np.nan)
    y = pdf["TARGET"].to_numpy(dtype=float)
    keys = pdf["SK_ID_CURR"].to_numpy()
    fold = pdf["fold"].to_numpy()
    got = {r["fold"]: r["mse"] for r in model.knn_imputer_cv(spark, small_dir).collect()}
    for f in range(1, 6):
        tr, te = fold != f, fold == f
        keep = ~np.all(np.isnan(x[tr]), axis=0)
        xtr, xte = x[tr][:, keep], x[te][:, keep]
        a = _knn_fill(xtr, xtr, keys[tr], keys[tr], 5)
        b = _knn_fill(xte, xtr, keys[te], keys[tr], 5)
        want = float(np.mean((y[te] - _centred_ols(a, y[tr])(b)) ** 2))
        assert got[f] == pytest.approx(want, rel=1e-6)


def test_mart_model_matches_least_squares(spark, small_dir):
    """Fold errors and gains against numpy on the same features."""
    table, feats = model.model_table(*model._mart_apps(spark, small_dir))
    assert {"PREVIOUS_LOANS_COUNT", "PREVIOUS_APPLICATION_COUNT", "CREDIT_TERM"} <= set(feats)
    pdf = table.toPandas().sort_values("SK_ID_CURR")
    x, y, fold = pdf[feats].to_numpy(dtype=float, na_value=np.nan), pdf["TARGET"].to_numpy(float), pdf["fold"].to_numpy()
    score = np.empty(len(y))
    for f in range(1, 6):
        fit = fold != f
        used = ~np.isnan(x[fit]).all(axis=0)
        filled = np.where(np.isnan(x[:, used]), np.nanmedian(x[fit][:, used], axis=0), x[:, used])
        centre = filled[fit].mean(axis=0)
        slopes = np.linalg.lstsq(filled[fit] - centre, y[fit] - y[fit].mean(), rcond=1e-12)[0]
        score[~fit] = y[fit].mean() + (filled[~fit] - centre) @ slopes
    errors = {r["fold"]: r["mse"] for r in model.mart_model_cv(spark, small_dir).collect()}
    for f in range(1, 6):
        assert errors[f] == pytest.approx(((score - y)[fold == f] ** 2).mean(), rel=1e-4)
    assert errors[0] == pytest.approx(np.mean([errors[f] for f in range(1, 6)]))
    found = model.mart_scores(spark, small_dir).toPandas().sort_values("SK_ID_CURR")
    assert found["score"].to_numpy() == pytest.approx(score, abs=1e-3)


def test_gains_table(spark):
    rng = np.random.default_rng(4)
    score, target = np.round(rng.random(47), 1), rng.integers(0, 2, 47)
    rows = spark.createDataFrame([(i, int(t), float(s)) for i, (s, t) in enumerate(zip(score, target, strict=True))],
                                 "SK_ID_CURR long, TARGET int, score double")
    parts, seen = np.array_split(sorted(range(47), key=lambda i: (-score[i], i)), 10), 0
    for row, part in zip(model.gains_table(rows).orderBy("decile").collect(), parts, strict=True):
        defaults = int(target[part].sum())
        seen += defaults
        assert (row["clients"], row["defaults"]) == (len(part), defaults)
        assert row["default_rate"] == pytest.approx(defaults / len(part))
        assert row["captured_share"] == pytest.approx(seen / target.sum())


def test_food_k_errors_match_brute_force(spark, small_dir):
    kept = food._kept_products(spark.read.parquet(os.path.join(small_dir, "food_products.parquet")))
    x = kept.orderBy(food.ROW_ID).select(*food.CLEAN_NUMERIC).toPandas().to_numpy(dtype=float)
    x = (x - np.nanmean(x, axis=0)) / np.nanstd(x, axis=0)
    known, errors = ~np.isnan(x), {}
    for c in range(x.shape[1]):
        others = [o for o in range(x.shape[1]) if o != c]
        for k in (1, 5, 15):
            for i in np.flatnonzero(known[:, c]):
                near = []
                for j in np.flatnonzero(known[:, c]):
                    both = [o for o in others if known[i, o] and known[j, o]]
                    if i != j and both:
                        near.append((((x[i, both] - x[j, both]) ** 2).mean(), j))
                if near:
                    fill = np.mean([x[j, c] for _, j in sorted(near)[:k]])
                    errors.setdefault((k, c), []).append((fill - x[i, c]) ** 2)
    found = {r["k"]: r["rmse"] for r in food.food_knn_k_choice(spark, small_dir).collect()}
    for k in (1, 5, 15):
        expected = np.mean([np.sqrt(np.mean(v)) for (kk, _), v in errors.items() if kk == k])
        assert found[k] == pytest.approx(expected, rel=0.02)  # distances may tie


def test_application_polynomials(spark, small_dir):
    found = model.application_polynomials(spark, small_dir).toPandas().set_index("SK_ID_CURR").sort_index()
    train = pd.read_parquet(os.path.join(small_dir, "application_train.parquet"))
    filled = found[model.POLY_COLUMNS].astype(float).fillna(train[model.POLY_COLUMNS].median())
    assert found["EXT_SOURCE_1^2 DAYS_BIRTH"].to_numpy() == pytest.approx(
        (filled["EXT_SOURCE_1"] ** 2 * filled["DAYS_BIRTH"]).to_numpy())
    assert found["EXT_SOURCE_2 EXT_SOURCE_3"].notna().all()
    assert len(found.columns) == len(train.columns) - 1 + 1 + 30


def test_drift_matches_brute_force(spark, table_dir):
    train, test = (pd.read_parquet(os.path.join(table_dir, f"application_{t}.parquet")) for t in ("train", "test"))
    found = {r["column_name"]: r for r in history.train_test_drift(spark, table_dir).collect()}
    assert set(found) == set(test.columns) - {"SK_ID_CURR"}
    for c, row in found.items():
        a, b = train[c], test[c]
        if pd.api.types.is_numeric_dtype(a):
            known = np.sort(a.dropna().to_numpy(float))
            limits = {known[-(-i * len(known) // 10) - 1] for i in range(1, 10)} if len(known) else set()
            a, b = (s.map(lambda v: None if pd.isna(v) else sum(x < v for x in limits)) for s in (a, b))
        p, q = (s.astype(object).where(s.notna(), "no value").value_counts(normalize=True) for s in (a, b))
        groups = p.index.union(q.index, sort=False)
        p, q = (s.reindex(groups, fill_value=0).clip(lower=0.0001) for s in (p, q))
        assert row["groups"] == len(groups), c
        assert row["psi"] == pytest.approx(((q - p) * np.log(q / p)).sum(), abs=1e-9), c


def test_food_report(spark, small_dir):
    report = food.food_cleaning_report(spark, small_dir).first()
    assert report["rows_start"] >= report["rows_before_range"] >= report["rows_end"] > 0
    assert report["kept_pct"] == pytest.approx(100 * report["rows_end"] / report["rows_start"])
    assert report["range_removed_pct"] == pytest.approx(
        100 * (1 - report["rows_end"] / report["rows_before_range"]))


def test_neighbour_scores_match_brute_force_with_rows_that_have_no_donor(spark):
    """Each k and fold against a loop over all rows; two rows share no column with any other."""
    rng = np.random.default_rng(4)
    n, folds = 60, {1: [2], 2: [1], 3: [1, 2]}
    x = rng.integers(-99, 99, size=(n, 3)).astype(float)  # whole numbers, so that ties are exact
    x[rng.random(x.shape) < 0.2] = np.nan
    x[[7, 8]] = np.nan
    y, fold = rng.integers(0, 2, n), np.arange(n) % 3 + 1
    rows = [(i, int(fold[i]), int(y[i]), *[None if np.isnan(v) else float(v) for v in x[i]]) for i in range(n)]
    table = spark.createDataFrame(rows, f"{model.KEY} long, fold int, {model.TARGET} int, a double, b double, c double")
    got = model._knn_cv_scores(spark, table, ["a", "b", "c"], [2, 4], folds)
    keys = np.arange(n)
    for f, donors_of in folds.items():
        train, test = np.isin(fold, donors_of), fold == f
        for k in (2, 4):
            fit, held = (_knn_fill(x[rows_of], x[train], keys[rows_of], keys[train], k) for rows_of in (train, test))
            known = np.nanmean(x[train], axis=0)
            fit, held = np.where(np.isnan(fit), known, fit), np.where(np.isnan(held), known, held)
            beta = np.linalg.lstsq(np.column_stack([np.ones(len(fit)), fit]), y[train], rcond=None)[0]
            want = np.mean((y[test] - beta[0] - held @ beta[1:]) ** 2)
            assert got[(f, k)] == pytest.approx(want, rel=1e-9)


def test_grid_search_matches_brute_force(spark, small_dir):
    """Scores of two neighbour counts, the best one, and its score on the held-out clients."""
    got = {r["k"]: r for r in model.knn_imputer_grid_search(spark, small_dir).collect()}
    assert sorted(got) == list(range(3, 16))
    assert all(r["mse_mean"] == pytest.approx(np.mean([r[f"mse_fold{f}"] for f in range(1, 6)])) for r in got.values())
    best = min(got, key=lambda k: (got[k]["mse_mean"], k))
    assert [k for k, r in got.items() if r["best"]] == [k for k, r in got.items() if r["holdout_mse"] is not None] == [best]

    train, _, feats = model.encode_tables(*model._apps(spark, small_dir))
    split = model.train_test_split(spark, small_dir).select("SK_ID_CURR", "is_holdout")
    pdf = train.join(split, "SK_ID_CURR").toPandas().sort_values("SK_ID_CURR")
    x, y = pdf[feats].to_numpy(dtype=float, na_value=np.nan), pdf["TARGET"].to_numpy(dtype=float)
    keys, held = pdf["SK_ID_CURR"].to_numpy(), pdf["is_holdout"].to_numpy(dtype=bool)

    def score(fit, test, k):
        known = ~np.all(np.isnan(x[fit]), axis=0)
        a, b = (_knn_fill(x[rows][:, known], x[fit][:, known], keys[rows], keys[fit], k) for rows in (fit, test))
        return float(np.mean((y[test] - _centred_ols(a, y[fit])(b)) ** 2))

    first_fold = np.array_split(np.flatnonzero(~held), 5)[0]
    others = np.setdiff1d(np.flatnonzero(~held), first_fold)
    for k in (3, 11):
        assert got[k]["mse_fold1"] == pytest.approx(score(others, first_fold, k), rel=1e-6)
    assert got[best]["holdout_mse"] == pytest.approx(score(np.flatnonzero(~held), np.flatnonzero(held), best), rel=1e-6)
