"""Jobs over the food product export: filters, parsing, profiling, outliers,
principal components and the merge of repeated submissions.

Each job takes the Spark session and the folder holding the Parquet tables.
The ``*_SQL`` constants state the same results in SQL over views named like
the tables, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.exprs import convert_types, percent
from riskframe.operators import cleaning, knn, profile
from riskframe.operators.features import fill_values, fit_means
from riskframe.operators.regression import standardize
from riskframe.operators.stats import iqr_fences, pca_correlation
from riskframe.session import checkpoint_dir
from riskframe.sources import read_table, write_csv

# Nutrient columns given in grams per 100 g (energy is in kJ and is not one).
GRAM_NUTRIENTS = ["proteins_100g", "sugars_100g", "fiber_100g", "salt_100g"]
NUTRIENTS = ["energy_100g", *GRAM_NUTRIENTS]
PCA_COLUMNS = [*NUTRIENTS, "nutrition_score_fr_100g"]
DATETIME_COLUMNS = ["created_datetime", "last_modified_datetime"]
LATEST_VERSION_COLUMNS = ["code", "url", "creator", "created_t", "last_modified_t", "product_name", "brands",
                          "countries_fr", "energy_100g"]
DEFAULT_COUNTRY = "France"


def food_country_filter(spark: SparkSession, data_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Products whose country list contains ``country`` (case-sensitive substring)."""
    food = read_table(spark, data_dir, "food_products")
    kept = cleaning.contains_filter(food, "countries_fr", country)
    return kept.select("code", "product_name", "countries_fr",
                       cleaning.count_list_items("countries_fr").alias("n_items"))


FOOD_COUNTRY_FILTER_SQL = """
SELECT code, product_name, countries_fr,
       len(list_filter(string_split(countries_fr, ','), lambda s: length(trim(s)) > 0))::INT AS n_items
FROM food_products WHERE contains(countries_fr, 'France')
"""


def energy_kcal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per 100 g in kilocalories next to the given kilojoules."""
    food = read_table(spark, data_dir, "food_products")
    return food.select("code", "energy_100g", cleaning.kj_to_kcal("energy_100g").alias("energy_kcal_100g"))


ENERGY_KCAL_SQL = "SELECT code, energy_100g, energy_100g / 4.184 AS energy_kcal_100g FROM food_products"


def food_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill rate of every column and of the whole table (row '*')."""
    return profile.missing_report_with_total(read_table(spark, data_dir, "food_products"), "*")


FOOD_MISSING_REPORT_SQL = """
WITH w AS (SELECT count(*) AS __n, count(COLUMNS(*)) FROM food_products),
     c AS (SELECT column_name, __n, nonnull FROM (UNPIVOT w ON COLUMNS(* EXCLUDE (__n))
                                                  INTO NAME column_name VALUE nonnull))
SELECT column_name, (__n - nonnull)::BIGINT AS missing_count, 100.0 * nonnull / __n AS fill_pct FROM c
UNION ALL
SELECT '*', sum(__n - nonnull)::BIGINT, 100.0 * sum(nonnull) / sum(__n) FROM c
"""


def food_range_filter_share(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Share of products removed by the 0..100 g range check of the gram nutrients.

    With ``output`` the kept rows are written there as Parquet.
    """
    food = read_table(spark, data_dir, "food_products")
    if output is not None:
        cleaning.range_filter(food, GRAM_NUTRIENTS, 0.0, 100.0).write.mode("overwrite").parquet(output)
    return cleaning.range_filter_share(food, GRAM_NUTRIENTS, 0.0, 100.0)


FOOD_RANGE_FILTER_SHARE_SQL = """
SELECT count(*)::BIGINT AS rows_before,
       count(*) FILTER (WHERE {ok})::BIGINT AS rows_after,
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(*) FILTER (WHERE {ok})) / count(*) END AS removed_pct
FROM food_products
""".format(ok=" AND ".join(f"({c} IS NULL OR {c} BETWEEN 0 AND 100)" for c in GRAM_NUTRIENTS))


def food_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse counts and range of the two ISO date-time text columns."""
    return cleaning.parse_report(read_table(spark, data_dir, "food_products"), DATETIME_COLUMNS)


def _parse_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}Z?') "
            f"THEN try_strptime(replace(rtrim({c}, 'Z'), 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


FOOD_DATE_PARSE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null_text,
       count(*) FILTER (WHERE {c} IS NOT NULL AND ({_parse_sql(c)}) IS NULL)::BIGINT AS n_unparsed,
       count({_parse_sql(c)})::BIGINT AS n_parsed, min({_parse_sql(c)}) AS min_ts, max({_parse_sql(c)}) AS max_ts
FROM food_products""" for c in DATETIME_COLUMNS)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey fences (factor 1.5) of the nutrient columns and the values outside them."""
    return iqr_fences(read_table(spark, data_dir, "food_products"), NUTRIENTS, 1.5)


IQR_OUTLIERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       CASE WHEN q1 IS NOT NULL THEN (SELECT count(*) FROM food_products
            WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) END::BIGINT AS n_outliers
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM food_products)"""
    for c in NUTRIENTS)


def nutrient_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the standardised nutrients and nutrition score."""
    food = read_table(spark, data_dir, "food_products")
    return pca_correlation(food, PCA_COLUMNS)


def food_products_latest_version(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Newest submission per trimmed barcode with the number of submissions.

    With ``target`` the submissions are merged into the table there, and the
    merged table is returned (see ``cleaning.upsert_newest_versions``).
    """
    food = read_table(spark, data_dir, "food_products")
    if target is not None:
        return cleaning.upsert_newest_versions(spark, food, target, "code", LATEST_VERSION_COLUMNS)
    return cleaning.newest_versions(food, "code", LATEST_VERSION_COLUMNS)


FOOD_PRODUCTS_LATEST_VERSION_SQL = """
WITH r AS (SELECT trim(code) AS k, * EXCLUDE (code) FROM food_products WHERE code IS NOT NULL),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY k ORDER BY last_modified_t DESC, created_t DESC,
                                             url COLLATE "C" ASC, {rest}) AS rn,
                       count(*) OVER (PARTITION BY k) AS version_count FROM r)
SELECT k AS code, url, creator, created_t, last_modified_t, product_name, brands, countries_fr, energy_100g,
       version_count::BIGINT AS version_count
FROM ranked WHERE rn = 1
""".format(rest=", ".join(f"{c} ASC NULLS FIRST" for c in ["creator", "product_name", "brands", "countries_fr",
                                                           "energy_100g"]))


# Fields a kept product must have, and the columns of the cleaned table.
REQUIRED_FIELDS = ["code", "product_name", "brands"]
CLEAN_COLUMNS = ["code", "url", "product_name", "brands", "countries_fr", "nutrition_score_fr_100g",
                 "nutrition_grade_fr", "additives_n", "additives_fr", "quantity", "energy_100g", "proteins_100g",
                 "sugars_100g", "fiber_100g", "salt_100g"]
CLEAN_NUMERIC = ["nutrition_score_fr_100g", "additives_n", "energy_100g", "proteins_100g", "sugars_100g",
                 "fiber_100g", "salt_100g"]
CLEAN_TEXT_FILL = ["nutrition_grade_fr", "additives_fr", "quantity"]
K_GRID = list(range(1, 16))
ROW_ID = "_row_id"


def _kept_products(food: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Required fields present, whitelisted columns, numbers as doubles, country substring; with a stable row id.

    Numbers that do not parse become NULL. The id comes from
    ``monotonically_increasing_id`` and the rows are checkpointed right
    after, so the id stays the same in every later job.
    """
    whole = cleaning.drop_nulls(food, REQUIRED_FIELDS).select(*CLEAN_COLUMNS)
    kept = cleaning.contains_filter(convert_types(whole, dict.fromkeys(CLEAN_NUMERIC, "double")), "countries_fr", country)
    checkpoint_dir(food.sparkSession)
    return kept.withColumn(ROW_ID, F.monotonically_increasing_id()).checkpoint(eager=True)


def knn_k_errors(rows: DataFrame, key: str, columns: list[str], ks: list[int]) -> DataFrame:
    """k, rmse, n_values: error of imputing every known value from its k nearest other rows.

    ``rmse`` is the mean over the columns of each one's root mean squared
    error, so with standardised columns all of them have the same say.
    """
    cands = knn.knn_candidates(rows, key, columns, columns, max(ks), leave_one_out=True)
    fills = knn.knn_fill_values(cands, ks)
    truth = rows.select(F.col(key).cast("long").alias("qkey"), *[F.col(c).cast("double").alias(c) for c in columns])
    truth_long = truth.unpivot(["qkey"], columns, "target", "truth").where(F.col("truth").isNotNull())
    joined = fills.join(truth_long, ["qkey", "target"])
    errs = joined.select("target", F.inline(F.array(*[
        F.struct(F.lit(kk).alias("k"), F.pow(F.col(f"fill_{kk}") - F.col("truth"), 2).alias("se")) for kk in ks])))
    per_column = errs.groupBy("k", "target").agg(F.sqrt(F.avg("se")).alias("rmse"), F.count("se").alias("n"))
    return per_column.groupBy("k").agg(F.avg("rmse").alias("rmse"), F.sum("n").alias("n_values"))


def _choose_k(standard: DataFrame) -> DataFrame:
    errs = knn_k_errors(standard, ROW_ID, CLEAN_NUMERIC, K_GRID)
    order = Window.orderBy(F.col("rmse").asc_nulls_last(), F.col("k").asc())
    return errs.withColumn("best", F.row_number().over(order) == 1).select(
        F.col("k").cast("int"), "rmse", F.col("n_values").cast("long"), "best")


def food_knn_k_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbour count for imputing the numeric food columns, chosen by leave-one-out error.

    Over the kept French products, every known numeric value is hidden in
    turn and imputed from its k nearest other products. Columns are divided
    by their deviation first, for the distances and for the errors: energy in
    kilojoules would decide alone otherwise. One row per k in 1..15 with the
    mean error of the columns, the number of values, and ``best`` (lowest
    error, smallest k on ties).
    """
    kept = _kept_products(read_table(spark, data_dir, "food_products"))
    return _choose_k(standardize(kept, CLEAN_NUMERIC)[0])


def clean_food_products_with_report(spark: SparkSession, data_dir: str, k: int | None = None,
                                    output: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The cleaned products and a one-row report.

    Steps: required fields, column whitelist, French products, numeric gaps
    filled by k-nearest-neighbour imputation (k as in ``food_knn_k_choice``
    unless given; a gap without donor gets the column mean), text gaps filled
    with the most frequent value, then the 0..100 g range filter. The report
    holds rows_start, rows_before_range, rows_end, kept_pct and
    range_removed_pct. With ``output`` the cleaned table is written to
    output/products and the report to output/report, as CSV with a header.
    """
    food = read_table(spark, data_dir, "food_products")
    kept = _kept_products(food)
    standard, means, devs = standardize(kept, CLEAN_NUMERIC)
    if k is None:
        choice = _choose_k(standard).where(F.col("best")).first()
        k = int(choice["k"]) if choice is not None else 5
    cands = knn.knn_candidates(standard, ROW_ID, CLEAN_NUMERIC, CLEAN_NUMERIC, k)
    unit = F.create_map(*[F.lit(x) for c, m, d in zip(CLEAN_NUMERIC, means, devs, strict=True)
                          for x in (c, [float(m), float(d)])])[F.col("target")]
    fills = knn.knn_fill_values(cands, [k]).withColumn(f"fill_{k}", F.col(f"fill_{k}") * unit[1] + unit[0])
    filled = knn.apply_fills(kept, ROW_ID, fills, f"fill_{k}", CLEAN_NUMERIC)
    filled = fill_values(filled, fit_means(kept, CLEAN_NUMERIC))
    before_range = cleaning.fill_with(filled, cleaning.most_frequent(kept, CLEAN_TEXT_FILL)).checkpoint(eager=True)
    cleaned = cleaning.range_filter(before_range, GRAM_NUTRIENTS, 0.0, 100.0).select(*CLEAN_COLUMNS)
    counts = cleaning.range_filter_share(before_range, GRAM_NUTRIENTS, 0.0, 100.0)
    rows_start = food.agg(F.count(F.lit(1)).alias("rows_start"))
    report = rows_start.join(F.broadcast(counts)).select(
        "rows_start", F.col("rows_before").alias("rows_before_range"), F.col("rows_after").alias("rows_end"),
        percent(F.col("rows_after"), F.col("rows_start")).alias("kept_pct"),
        F.col("removed_pct").alias("range_removed_pct"))
    if output is not None:
        write_csv(cleaned, f"{output.rstrip('/')}/products")
        write_csv(report, f"{output.rstrip('/')}/report")
    return cleaned, report


def clean_food_products(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The cleaned French products, without nulls; ``output`` as in ``clean_food_products_with_report``."""
    return clean_food_products_with_report(spark, data_dir, output=output)[0]


def food_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many products the cleaning starts with, keeps, and removes by the range filter."""
    return clean_food_products_with_report(spark, data_dir)[1]
