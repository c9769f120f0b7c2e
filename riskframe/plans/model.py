"""Model-table jobs: encoding, samples and folds, imputation, and
cross-validated least-squares scoring of default.

The model table is the training applications with text columns encoded:
two-valued columns as 0/1 codes learned on train, the others as one
indicator per value found in both train and test. Folds are contiguous
blocks of SK_ID_CURR order. Imputation statistics of a fold are computed on
the other folds only.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import mul
from uuid import uuid4

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.exprs import numeric_columns, string_columns
from riskframe.operators import features as feat
from riskframe.operators import knn, regression, sampling
from riskframe.operators.ranking import medians_without_fold, row_positions
from riskframe.operators.rollup import stack
from riskframe.operators.stages import GapFiller, LeastSquares, TextEncoder
from riskframe.operators.stats import correlations_with
from riskframe.plans.rollups import build_feature_mart
from riskframe.session import checkpoint_dir
from riskframe.sources import read_table, write_csv

KEY = "SK_ID_CURR"
TARGET = "TARGET"
BINARY_COLUMNS = ["NAME_CONTRACT_TYPE", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]
IMPUTE_COLUMNS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "AMT_ANNUITY", "AMT_GOODS_PRICE", "OWN_CAR_AGE",
                  "CNT_FAM_MEMBERS", "AMT_REQ_CREDIT_BUREAU_YEAR"]
MODE_COLUMNS = ["NAME_TYPE_SUITE", "OCCUPATION_TYPE", "EMERGENCYSTATE_MODE"]
POLY_COLUMNS = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_BIRTH"]
N_FOLDS = 5
SAMPLE_SEED = 42


def _apps(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "application_train"), read_table(spark, data_dir, "application_test")


def binary_label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 codes of the two-valued text columns, learned on train, for train and test."""
    train, test = _apps(spark, data_dir)
    codes = feat.fit_binary_codes(train, BINARY_COLUMNS)
    both = stack(train.select(KEY, *BINARY_COLUMNS), test.select(KEY, *BINARY_COLUMNS))
    return codes.transform(both)


BINARY_LABEL_ENCODING_SQL = """
WITH a AS (SELECT SK_ID_CURR, {cols} FROM application_train UNION ALL SELECT SK_ID_CURR, {cols} FROM application_test)
SELECT SK_ID_CURR, {codes} FROM a
""".format(cols=", ".join(BINARY_COLUMNS), codes=", ".join(
    f"(CASE WHEN {c} IS NULL THEN NULL WHEN {c} = (SELECT min({c}) FROM application_train) THEN 0 ELSE 1 END)::INT "
    f"AS {c}" for c in BINARY_COLUMNS))


def fit_encoders(train: DataFrame, test: DataFrame) -> tuple[feat.BinaryCodes, feat.OneHotVocabulary]:
    """Two-code columns and one-hot vocabulary of the text columns, learned on train (and test)."""
    text = string_columns(train, exclude=[KEY, TARGET])
    summary = feat.value_summary(train, text) if text else {}
    binary, multi = feat.split_text_columns(summary)
    return feat.fit_binary_codes(train, binary, summary), feat.fit_one_hot(train, test, multi)


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form indicators (SK_ID_CURR, feature, indicator) for values in both tables."""
    train, test = _apps(spark, data_dir)
    text = string_columns(train, exclude=[KEY, TARGET])
    _, multi = feat.split_text_columns(feat.value_summary(train, text))
    both = stack(train.select(KEY, *multi), test.select(KEY, *multi))
    return feat.one_hot_long(both, KEY, feat.shared_values(train, test, multi))


def _one_hot_sql(text_columns: list[str]) -> str:
    def long(table: str) -> str:
        return " UNION ALL ".join(f"SELECT SK_ID_CURR, '{c}' AS column_name, {c} AS value FROM {table}"
                                  for c in text_columns)
    return f"""
WITH tr AS ({long("application_train")}),
     te AS ({long("application_test")}),
     multi AS (SELECT column_name FROM tr GROUP BY column_name
               HAVING count(DISTINCT value) + CASE WHEN count(*) > count(value) THEN 1 ELSE 0 END > 2),
     kept AS (SELECT DISTINCT column_name, value FROM tr WHERE value IS NOT NULL
                AND column_name IN (SELECT column_name FROM multi)
              INTERSECT SELECT DISTINCT column_name, value FROM te WHERE value IS NOT NULL),
     rows AS (SELECT * FROM tr UNION ALL SELECT * FROM te)
SELECT r.SK_ID_CURR, k.column_name || '_' || k.value AS feature,
       coalesce(r.value = k.value, false)::INT AS indicator
FROM rows r JOIN kept k ON r.column_name = k.column_name
"""


# Text columns of the applications, used by the SQL statement of the one-hot encoding.
ONE_HOT_ENCODING_SQL = _one_hot_sql([
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE",
    "WEEKDAY_APPR_PROCESS_START", "ORGANIZATION_TYPE", "EMERGENCYSTATE_MODE"])


def encode_tables(train: DataFrame, test: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Encoded train (with TARGET) and test tables and the feature column list."""
    codes, vocab = fit_encoders(train, test)
    enc_train = vocab.transform_wide(codes.transform(train))
    enc_test = vocab.transform_wide(codes.transform(test))
    features = [c for c in enc_train.columns if c not in (KEY, TARGET) and c in set(enc_test.columns)]
    return (enc_train.select(KEY, *features, TARGET), enc_test.select(KEY, *features), features)


def encode_train_test(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Encoded model tables; train keeps TARGET, test has it NULL; ``is_test`` marks the source.

    With ``output`` the two tables are written as Parquet to output/train and output/test.
    """
    train, test = _apps(spark, data_dir)
    enc_train, enc_test, _ = encode_tables(train, test)
    if output is not None:
        enc_train.write.mode("overwrite").parquet(f"{output.rstrip('/')}/train")
        enc_test.write.mode("overwrite").parquet(f"{output.rstrip('/')}/test")
    return stack(enc_train.withColumn("is_test", F.lit(False)), enc_test.withColumn("is_test", F.lit(True)))


def exact_sample(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """Exactly ten percent of the training clients (halves to even), fixed by the seed."""
    train = read_table(spark, data_dir, "application_train").select(KEY, TARGET)
    return sampling.exact_sample(train, KEY, "0.1", seed)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED) -> DataFrame:
    """All training clients with is_holdout true for exactly ceil(20 %) of them."""
    train = read_table(spark, data_dir, "application_train").select(KEY, TARGET)
    return sampling.holdout_split(train, KEY, "0.2", seed)


def contiguous_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds of the training clients in key order."""
    train = read_table(spark, data_dir, "application_train").select(KEY)
    return sampling.contiguous_folds(train, KEY, N_FOLDS)


CONTIGUOUS_FOLDS_SQL = """
SELECT SK_ID_CURR, ntile(5) OVER (ORDER BY SK_ID_CURR)::INT AS fold FROM application_train
"""


def _imputed(spark: SparkSession, data_dir: str, values_of) -> DataFrame:
    train, test = _apps(spark, data_dir)
    values = values_of(train, IMPUTE_COLUMNS)
    both = stack(train.select(KEY, *IMPUTE_COLUMNS).withColumn("is_test", F.lit(False)),
                 test.select(KEY, *IMPUTE_COLUMNS).withColumn("is_test", F.lit(True)))
    both = both.select(KEY, "is_test", *[F.col(c).cast("double").alias(c) for c in IMPUTE_COLUMNS])
    return feat.fill_values(both, values)


def mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric gaps of train and test filled with the training mean."""
    return _imputed(spark, data_dir, feat.fit_means)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric gaps of train and test filled with the exact training median."""
    return _imputed(spark, data_dir, feat.fit_medians)


def _impute_sql(stat: str) -> str:
    fills = ", ".join(f"coalesce({c}::DOUBLE, (SELECT {stat}({c}::DOUBLE) FROM application_train)) AS {c}"
                      for c in IMPUTE_COLUMNS)
    cols = ", ".join(IMPUTE_COLUMNS)
    return (f"WITH a AS (SELECT SK_ID_CURR, false AS is_test, {cols} FROM application_train "
            f"UNION ALL SELECT SK_ID_CURR, true AS is_test, {cols} FROM application_test) "
            f"SELECT SK_ID_CURR, is_test, {fills} FROM a")


MEAN_IMPUTE_SQL = _impute_sql("avg")
MEDIAN_IMPUTE_SQL = _impute_sql("median")


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical gaps of train and test filled with the most frequent training value."""
    from riskframe.operators.cleaning import fill_with, most_frequent
    train, test = _apps(spark, data_dir)
    modes = most_frequent(train, MODE_COLUMNS)
    both = stack(train.select(KEY, *MODE_COLUMNS), test.select(KEY, *MODE_COLUMNS))
    return fill_with(both, modes)


MODE_IMPUTE_SQL = """
WITH a AS (SELECT SK_ID_CURR, {cols} FROM application_train UNION ALL SELECT SK_ID_CURR, {cols} FROM application_test)
SELECT SK_ID_CURR, {fills} FROM a
""".format(cols=", ".join(MODE_COLUMNS), fills=", ".join(
    f"coalesce({c}, (SELECT {c} FROM application_train WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} COLLATE \"C\" ASC LIMIT 1)) AS {c}" for c in MODE_COLUMNS))


def model_table(train: DataFrame, test: DataFrame) -> tuple[DataFrame, list[str]]:
    """Encoded training table with its fold column, and the feature list."""
    enc_train, _, features = encode_tables(train, test)
    return sampling.contiguous_folds(enc_train, KEY, N_FOLDS), features


def held_out_medians(df: DataFrame, features: list[str], fold_col: str = "fold",
                     n_folds: int = N_FOLDS) -> dict[int, np.ndarray]:
    """Per held-out fold, the exact median of each feature over the other folds (vector over z)."""
    index = {c: i + 1 for i, c in enumerate(features)}
    out = {f: np.full(len(features) + 2, np.nan) for f in range(1, n_folds + 1)}
    for r in medians_without_fold(df, features, fold_col, list(out)).collect():
        out[r["held_out"]][index[r["column_name"]]] = r["q"]
    return out


def _cv_table(spark: SparkSession, scores: list[tuple[int, float]]) -> DataFrame:
    mean = float(np.mean([s for _, s in scores])) if scores else None
    rows = [(f, s) for f, s in scores] + [(0, mean)]
    return spark.createDataFrame(rows, "fold int, mse double")


def _cv(apps: tuple[DataFrame, DataFrame], rules: tuple[str, ...]) -> dict[str, list[tuple[int, float]]]:
    """{rule: [(fold, mse)]} for each fill rule, from one model table and one statistics pass."""
    table, features = model_table(*apps)
    table = table.cache()
    std = None
    try:
        std, _, devs = regression.standardize(table, features)
        std = std.cache()
        medians = held_out_medians(std, features) if "median" in rules else None
        stats = regression.fold_statistics(std, features, TARGET, "fold")
        return {rule: regression.cross_validated_mse(std, features, TARGET, "fold", rule, medians, devs, stats)
                for rule in rules}
    finally:
        if std is not None:
            std.unpersist()
        table.unpersist()


def mean_imputer_cv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Five-fold MSE of OLS after mean imputation; fold 0 is the mean of the five.

    With ``output`` the table is written there as CSV.
    """
    out = _cv_table(spark, _cv(_apps(spark, data_dir), ("mean",))["mean"])
    if output is not None:
        write_csv(out.coalesce(1), output)
    return out


def median_imputer_cv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Five-fold MSE of OLS after exact median imputation; fold 0 is the mean of the five."""
    out = _cv_table(spark, _cv(_apps(spark, data_dir), ("median",))["median"])
    if output is not None:
        write_csv(out.coalesce(1), output)
    return out


def _mart_apps(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and test applications with their credit-history and ratio features.

    The mart is written once, as the model jobs read it several times.
    """
    checkpoint_dir(spark)
    mart = build_feature_mart(spark, data_dir).checkpoint()
    return mart.where(~F.col("is_test")).drop("is_test"), mart.where("is_test").drop("is_test", TARGET)


def mart_model_cv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Five-fold MSE of OLS on application and credit-history features after median imputation; fold 0 = mean.

    With ``output`` the table is written there as CSV.
    """
    out = _cv_table(spark, _cv(_mart_apps(spark, data_dir), ("median",))["median"])
    if output is not None:
        write_csv(out.coalesce(1), output)
    return out


def mart_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """SK_ID_CURR, TARGET and held-out score of every training client by the model of ``mart_model_cv``."""
    table, features = model_table(*_mart_apps(spark, data_dir))
    standard, _, devs = regression.standardize(table, features)
    standard = standard.checkpoint()
    medians = held_out_medians(standard, features)
    models = regression.fold_models(regression.fold_statistics(standard, features, TARGET, "fold"), "median",
                                    medians, devs)
    return regression.held_out_scores(standard, KEY, features, TARGET, "fold", models)


def gains_table(scores: DataFrame, groups: int = 10) -> DataFrame:
    """Clients and defaults per group of falling score (columns SK_ID_CURR, TARGET, score), and the share captured.

    Groups are contiguous, the first ones one client longer where they cannot
    be equal; ties go by key. There are few groups, so the last window is small.
    """
    ordered = row_positions(scores.withColumn("_falling", -F.col("score")), ["_falling", KEY], "_pos")
    decile = sampling.fold_of_position(F.col("_pos"), scores.count(), groups)
    per_group = ordered.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("clients"), F.count_if(F.col(TARGET) == 1).alias("defaults"))
    so_far, all_groups = F.sum("defaults").over(Window.orderBy("decile")), F.sum("defaults").over(Window.partitionBy())
    return per_group.select("decile", "clients", "defaults", (F.col("defaults") / F.col("clients")).alias("default_rate"),
                            F.try_divide(so_far.cast("double"), all_groups).alias("captured_share"))


def mart_score_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many defaults the riskiest tenth of clients, and each further tenth, contains."""
    return gains_table(mart_scores(spark, data_dir).checkpoint())


def imputer_choice(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Mean against median imputation by cross-validated error; median wins exact ties."""
    rows = []
    results = _cv(_apps(spark, data_dir), ("mean", "median"))
    for method in ("mean", "median"):
        scores = [s for _, s in results[method]]
        rows.append((method, *scores, float(np.mean(scores))))
    best_mean = min(r[-1] for r in rows)
    winner = "median" if rows[1][-1] == best_mean else "mean"
    table = [(*r, r[0] == winner) for r in rows]
    out = spark.createDataFrame(table, "method string, mse_fold1 double, mse_fold2 double, mse_fold3 double, "
                                       "mse_fold4 double, mse_fold5 double, mse_mean double, best boolean")
    if output is not None:
        write_csv(out.coalesce(1), output)
    return out


def predict_default_test(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """OLS of TARGET on median-imputed numeric features of train, scored on the test clients."""
    train, test = _apps(spark, data_dir)
    cols = [c for c in numeric_columns(train, exclude=[KEY, TARGET]) if c in set(test.columns)]
    medians = feat.fit_medians(train, cols)
    cols = [c for c in cols if medians[c] is not None]
    filled_train = feat.fill_values(train.select(*[F.col(c).cast("double").alias(c) for c in cols], TARGET),
                                    {c: medians[c] for c in cols})
    beta = regression.fit_ols(filled_train, cols, TARGET)
    filled_test = feat.fill_values(test.select(KEY, *[F.col(c).cast("double").alias(c) for c in cols]),
                                   {c: medians[c] for c in cols})
    scored = filled_test.select(KEY, regression.predict_expression(cols, beta).alias("score"))
    if output is not None:
        scored.write.mode("overwrite").parquet(output)
    return scored


def save_default_model(spark: SparkSession, data_dir: str, path: str) -> str:
    """Fit the default model on the training applications and write it to the new folder ``path``.

    Texts are encoded, gaps filled with medians, and TARGET predicted by least
    squares. ``PipelineModel.load(path)`` scores any table with the same columns.
    """
    train = read_table(spark, data_dir, "application_train")
    stages = [TextEncoder(), GapFiller([KEY, TARGET]), LeastSquares(TARGET, [KEY])]
    Pipeline(stages=stages).fit(train).save(path)
    return path


def score_new_applications(spark: SparkSession, data_dir: str, saved: str | None = None) -> DataFrame:
    """SK_ID_CURR and default score of each test client by a saved model.

    ``saved`` is the folder of a model written by ``save_default_model``.
    Without it, one is fitted and kept in a new folder beside the checkpoints.
    """
    saved = saved or save_default_model(spark, data_dir, f"{checkpoint_dir(spark)}/default-model-{uuid4().hex}")
    return PipelineModel.load(saved).transform(read_table(spark, data_dir, "application_test")).select(KEY, "score")


def polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree-3 monomials of the external scores and DAYS_BIRTH for train and test clients.

    Gaps are filled with the training median first; the monomial columns are
    named like 'EXT_SOURCE_1^2 DAYS_BIRTH' (constant '1' first) and joined to
    each client by key, with TARGET (NULL for test) and ``is_test``.
    """
    train, test = _apps(spark, data_dir)
    medians = feat.fit_medians(train, POLY_COLUMNS)
    rows = stack(train.select(KEY, TARGET, *POLY_COLUMNS).withColumn("is_test", F.lit(False)),
                 test.select(KEY, *POLY_COLUMNS).withColumn("is_test", F.lit(True)))
    filled = feat.fill_values(rows.select(KEY, TARGET, "is_test",
                                          *[F.col(c).cast("double").alias(c) for c in POLY_COLUMNS]), medians)
    return feat.polynomial_features(filled, POLY_COLUMNS, 3, keep=[KEY, TARGET, "is_test"])


def application_polynomials(spark: SparkSession, data_dir: str) -> DataFrame:
    """All applications with the degree-2 and degree-3 monomials as further columns; ``is_test`` marks the source.

    The columns are the same for train and test. Gaps of the four columns are
    filled with the training median inside the monomials only.
    """
    train, test = _apps(spark, data_dir)
    medians = feat.fit_medians(train, POLY_COLUMNS)
    rows = stack(train.withColumn("is_test", F.lit(False)), test.withColumn("is_test", F.lit(True)))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in POLY_COLUMNS}
    columns = {}
    for name, powers in feat.polynomial_terms(POLY_COLUMNS, 3):
        factors = [filled[c] for c, p in zip(POLY_COLUMNS, powers, strict=True) for _ in range(p)]
        if len(factors) > 1:
            columns[name] = reduce(mul, factors)
    return rows.withColumns(columns)


def polynomial_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each degree-3 monomial with TARGET (constant columns give NULL)."""
    poly = polynomial_features(spark, data_dir).where(~F.col("is_test") & F.col(TARGET).isNotNull())
    names = [name for name, _ in feat.polynomial_terms(POLY_COLUMNS, 3)]
    return correlations_with(poly, names, TARGET)


KNN_SCORES = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
KNN_NEIGHBOURS = 5
KNN_GRID = list(range(3, 16))


def knn_impute(spark: SparkSession, data_dir: str, k: int = KNN_NEIGHBOURS) -> DataFrame:
    """External-score gaps filled from the k most similar training clients.

    Similarity uses the three scores and the age in years; a gap without
    any donor gets the column mean.
    """
    train = read_table(spark, data_dir, "application_train")
    rows = train.select(KEY, *[F.col(c).cast("double").alias(c) for c in KNN_SCORES],
                        (F.abs(F.col("DAYS_BIRTH")) / F.lit(365.0)).alias("AGE_YEARS"))
    feats = [*KNN_SCORES, "AGE_YEARS"]
    cands = knn.knn_candidates(rows, KEY, feats, KNN_SCORES, k)
    fills = knn.knn_fill_values(cands, [k])
    filled = knn.apply_fills(rows, KEY, fills, f"fill_{k}", KNN_SCORES)
    return feat.fill_values(filled.select(KEY, *KNN_SCORES), feat.fit_means(rows, KNN_SCORES))


def _knn_cv_scores(spark: SparkSession, table: DataFrame, features: list[str], ks: list[int],
                   train_folds: dict[int, list[int]]) -> dict[tuple[int, int], float]:
    """{(held-out fold, k): mse} of OLS after k-nearest-neighbour imputation from the training folds.

    The nearest donors are found once, for the largest k. The fills of each
    gap for every (held-out fold, k) are packed beside its row, one row per
    client, and only corrections for them are summed on top of one matrix per
    fold. Gaps without a donor get the mean of the values known in the
    training folds.
    """
    table = table.cache()
    packed = None
    try:
        gap_counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in features]).first()
        targets = [c for c in features if gap_counts[c] > 0]
        rows = table.select(KEY, F.col("fold").cast("int"), F.col(TARGET).cast("double"),
                            *[F.col(c).cast("double").alias(c) for c in features])
        if targets:
            fills = knn.knn_fill_values(knn.knn_candidates(table, KEY, features, targets, max(ks), "fold", train_folds), ks)
            places = F.create_map(*[F.lit(x) for i, (f, t) in enumerate(product(train_folds, targets)) for x in (f"{f} {t}", i)])
            gap = F.struct(places[F.concat_ws(" ", "held_out", "target")].alias("place"),
                           F.array(*[F.col(f"fill_{k}") for k in ks]).alias("fills"))
            by_row = fills.groupBy(F.col("qkey").alias(KEY)).agg(F.collect_list(gap).alias("_gaps")).select(
                KEY, F.col("_gaps.place").alias("_places"), F.flatten("_gaps.fills").alias("_fills"))
            rows = rows.join(by_row, KEY, "left")
        else:
            rows = rows.withColumns({"_places": F.array().cast("array<int>"), "_fills": F.array().cast("array<double>")})
        packed = rows.drop(KEY).cache()
        means, devs = regression.standardization(table, features)
        known = {r["fold"]: (np.array(r["n"]), np.array(r["total"])) for r in table.groupBy("fold").agg(
            F.array(*[F.count(c).cast("double") for c in features]).alias("n"),
            F.array(*[F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)) for c in features]).alias("total")).collect()}
        at = [features.index(c) for c in targets]
        default, active = {}, {}
        for f, others in train_folds.items():
            n, total = (sum((known[g][i] for g in others if g in known), np.zeros(len(features))) for i in (0, 1))
            active[f] = n > 0
            default[f] = np.where(n > 0, (total / np.maximum(n, 1) - means) / devs, 0.0)[at]
        gaps = regression.GapFills(features, targets, len(ks), train_folds, default, means, devs)
        grams = regression.filled_grams(packed, gaps, TARGET, "fold")
        betas = {f: np.column_stack([regression.solve_ols(gram, active[f], devs) for gram in grams[f]])
                 for f in train_folds if grams[f][0][0, 0] > 0}
        errors = regression.filled_errors(packed, gaps, TARGET, "fold", betas)
    finally:
        if packed is not None:
            packed.unpersist()
        table.unpersist()
    return {(f, k): float(mse) for f, by_k in errors.items() for k, mse in zip(ks, by_k, strict=True)}


def knn_imputer_cv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Five-fold MSE of OLS after 5-nearest-neighbour imputation from the training folds; fold 0 = mean."""
    table, features = model_table(*_apps(spark, data_dir))
    folds = {f: [g for g in range(1, N_FOLDS + 1) if g != f] for f in range(1, N_FOLDS + 1)}
    scores = _knn_cv_scores(spark, table, features, [KNN_NEIGHBOURS], folds)
    out = _cv_table(spark, sorted((f, s) for (f, _), s in scores.items()))
    if output is not None:
        write_csv(out.coalesce(1), output)
    return out


def knn_imputer_grid_search(spark: SparkSession, data_dir: str, seed: int = SAMPLE_SEED,
                            output: str | None = None) -> DataFrame:
    """Choose k in 3..15 by five-fold CV on an exact 80 % split, then refit on
    the 80 % and score the held-out 20 %.

    One row per k: fold scores, their mean, ``best`` (lowest mean, smallest k
    on ties) and ``holdout_mse`` for the best k.
    """
    train, test = _apps(spark, data_dir)
    enc_train, _, features = encode_tables(train, test)
    split = sampling.holdout_split(enc_train.select(KEY), KEY, "0.2", seed)
    fit_keys = split.where(~F.col("is_holdout")).select(KEY)
    folds = sampling.contiguous_folds(fit_keys, KEY, N_FOLDS)
    holdout_fold = N_FOLDS + 1
    assigned = folds.unionByName(split.where(F.col("is_holdout")).select(KEY, F.lit(holdout_fold).alias("fold")))
    table = enc_train.join(assigned, KEY)
    cv_folds = {f: [g for g in range(1, N_FOLDS + 1) if g != f] for f in range(1, N_FOLDS + 1)}
    # the held-out part is one more fold, so donors are searched once
    scores = _knn_cv_scores(spark, table, features, KNN_GRID, {**cv_folds, holdout_fold: list(range(1, N_FOLDS + 1))})
    means = {kk: float(np.mean([scores[(f, kk)] for f in range(1, N_FOLDS + 1)])) for kk in KNN_GRID}
    best_k = min(KNN_GRID, key=lambda kk: (means[kk], kk))
    holdout = scores[(holdout_fold, best_k)]
    rows = [(kk, *[scores[(f, kk)] for f in range(1, N_FOLDS + 1)], means[kk], kk == best_k,
             holdout if kk == best_k else None) for kk in KNN_GRID]
    out = spark.createDataFrame(rows, "k int, mse_fold1 double, mse_fold2 double, mse_fold3 double, "
                                      "mse_fold4 double, mse_fold5 double, mse_mean double, best boolean, "
                                      "holdout_mse double")
    if output is not None:
        write_csv(out.coalesce(1), output)
    return out
