"""Profiling and validation jobs over the credit study tables.

Each job takes the Spark session and the folder holding the Parquet tables
and returns a lazy DataFrame. The ``*_SQL`` constants state the same results
in plain SQL over views named like the tables; the tests run them on DuckDB
and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.exprs import null_mask, numeric_columns, string_columns
from riskframe.operators import integrity, profile
from riskframe.operators.rollup import stack
from riskframe.operators.stats import correlation_matrix
from riskframe.session import quarantine_dir as configured_quarantine
from riskframe.sources import CREDIT_TABLES, SOURCE_TABLES, read_table

# Columns of the applications that go missing in groups.
PARTLY_EMPTY_COLUMNS = [
    "EXT_SOURCE_1", "EXT_SOURCE_3", "OCCUPATION_TYPE", "APARTMENTS_AVG", "YEARS_BUILD_AVG",
    "FLOORSMAX_AVG", "TOTALAREA_MODE", "EMERGENCYSTATE_MODE",
]


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per source table."""
    out = None
    for name in SOURCE_TABLES:
        part = profile.table_profile(read_table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


_PROFILE_ONE_SQL = """
SELECT '{t}' AS table_name, s.rows, c.cols,
       CASE WHEN s.rows > 0 THEN 100.0 * m.nulls / (s.rows * c.cols) END AS missing_pct,
       CASE WHEN s.rows > 0 THEN 100.0 * (s.rows - d.distinct_rows) / s.rows END AS duplicate_pct,
       c.n_string, c.n_float, c.n_integer, c.n_boolean
FROM (SELECT count(*)::BIGINT AS rows FROM {t}) s,
     (SELECT count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM {t})) d,
     (SELECT coalesce(sum(s.rows - nonnull), 0)::BIGINT AS nulls
        FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM {t}) ON COLUMNS(*) INTO NAME k VALUE nonnull),
             (SELECT count(*) AS rows FROM {t}) s) m,
     (SELECT count(*)::INT AS cols,
             count(*) FILTER (WHERE data_type = 'VARCHAR')::INT AS n_string,
             count(*) FILTER (WHERE data_type IN ('DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%')::INT AS n_float,
             count(*) FILTER (WHERE data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT'))::INT
               AS n_integer,
             count(*) FILTER (WHERE data_type = 'BOOLEAN')::INT AS n_boolean
        FROM duckdb_columns() WHERE table_name = '{t}') c
"""

PROFILE_TABLES_SQL = "\nUNION ALL\n".join(_PROFILE_ONE_SQL.format(t=t) for t in SOURCE_TABLES)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and fill rate of every column of the training applications."""
    return profile.missing_report(read_table(spark, data_dir, "application_train"))


MISSING_REPORT_SQL = """
WITH w AS (SELECT count(*) AS __n, count(COLUMNS(*)) FROM application_train)
SELECT column_name, (__n - nonnull)::BIGINT AS missing_count, 100.0 * nonnull / __n AS fill_pct
FROM (UNPIVOT w ON COLUMNS(* EXCLUDE (__n)) INTO NAME column_name VALUE nonnull)
"""


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty columns of the training applications with the most nulls."""
    return profile.top_missing(read_table(spark, data_dir, "application_train"), 50)


TOP_MISSING_COLUMNS_SQL = """
WITH w AS (SELECT count(*) AS __n, count(COLUMNS(*)) FROM application_train),
     c AS (SELECT column_name, (__n - nonnull)::BIGINT AS missing_count, __n
           FROM (UNPIVOT w ON COLUMNS(* EXCLUDE (__n)) INTO NAME column_name VALUE nonnull)),
     r AS (SELECT row_number() OVER (ORDER BY missing_count DESC, column_name COLLATE "C" ASC)::INT AS rank_no,
                  column_name, missing_count, 100.0 * missing_count / __n AS missing_pct FROM c)
SELECT * FROM r WHERE rank_no <= 50
"""


def nullity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients per combination of missing partly-empty columns."""
    return profile.nullity_patterns(read_table(spark, data_dir, "application_train"), PARTLY_EMPTY_COLUMNS)


NULLITY_PATTERNS_SQL = """
WITH p AS (SELECT concat({flags}) AS pattern FROM application_train)
SELECT pattern, count(*)::BIGINT AS n, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       (length(pattern) - length(replace(pattern, '1', '')))::INT AS n_missing
FROM p GROUP BY pattern
""".format(flags=", ".join(f"CASE WHEN {c} IS NULL THEN '1' ELSE '0' END" for c in PARTLY_EMPTY_COLUMNS))


def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson r of the null masks of the partly-empty columns."""
    apps = read_table(spark, data_dir, "application_train")
    masks = apps.select(*[null_mask(c).alias(c) for c in PARTLY_EMPTY_COLUMNS])
    return correlation_matrix(masks, PARTLY_EMPTY_COLUMNS)


def _corr_sql(a: str, b: str) -> str:
    return (f"CASE WHEN stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 "
            f"AND stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL) > 0 "
            f"THEN covar_pop({a}, {b}) / (stddev_pop({a}) FILTER (WHERE {b} IS NOT NULL) "
            f"* stddev_pop({b}) FILTER (WHERE {a} IS NOT NULL)) END")


def _matrix_sql(source: str, cols: list[str], value: str = "r") -> str:
    parts = []
    for a in cols:
        for b in cols:
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_corr_sql(a, b)} AS {value} FROM {source}")
    return "\nUNION ALL\n".join(parts)


NULLITY_CORRELATION_SQL = "WITH m AS (SELECT {masks} FROM application_train)\n".format(
    masks=", ".join(f"CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END AS {c}" for c in PARTLY_EMPTY_COLUMNS)
) + _matrix_sql("m", PARTLY_EMPTY_COLUMNS)


def target_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaid and defaulted training clients with their shares."""
    counts = profile.value_counts(read_table(spark, data_dir, "application_train"), "TARGET")
    return counts.select(F.col("TARGET").cast("int"), "n", "share_pct")


TARGET_VALUE_COUNTS_SQL = """
SELECT TARGET::INT AS TARGET, count(*)::BIGINT AS n, 100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM application_train WHERE TARGET IS NOT NULL GROUP BY TARGET
"""


def categorical_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of every text column, and the two-code rule."""
    apps = read_table(spark, data_dir, "application_train")
    return profile.distinct_counts(apps, string_columns(apps))


# Text columns of the training applications.
APPLICATION_TEXT_COLUMNS = [
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_TYPE_SUITE", "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE",
    "WEEKDAY_APPR_PROCESS_START", "ORGANIZATION_TYPE", "EMERGENCYSTATE_MODE",
]

CATEGORICAL_DISTINCT_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS n_distinct, count(*) > count({c}) AS has_null,
       (count(DISTINCT {c}) + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END) <= 2 AS binary
FROM application_train""" for c in APPLICATION_TEXT_COLUMNS)


def describe_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of each numeric column."""
    apps = read_table(spark, data_dir, "application_train")
    return profile.describe(apps, numeric_columns(apps))


# Numeric columns of the training applications, in table order.
APPLICATION_NUMERIC_COLUMNS = [
    "SK_ID_CURR", "TARGET", "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE",
    "REGION_POPULATION_RELATIVE", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH",
    "OWN_CAR_AGE", "FLAG_MOBIL", "FLAG_EMAIL", "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT", "HOUR_APPR_PROCESS_START",
    "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "APARTMENTS_AVG", "YEARS_BUILD_AVG", "FLOORSMAX_AVG",
    "TOTALAREA_MODE", "DAYS_LAST_PHONE_CHANGE", "FLAG_DOCUMENT_3", "AMT_REQ_CREDIT_BUREAU_YEAR",
]


def describe_sql(table: str, columns: list[str], group: str | None = None) -> str:
    """SQL of ``describe`` for the given columns (and optional grouping column)."""
    parts = []
    for c in columns:
        g_sel = f"{group}, " if group else ""
        g_by = f" WHERE {group} IS NOT NULL GROUP BY {group}" if group else ""
        parts.append(
            f"""SELECT {g_sel}'{c}' AS column_name, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean,
       CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM {table}{g_by}""")
    return "\nUNION ALL\n".join(parts)


DESCRIBE_NUMERIC_COLUMNS_SQL = describe_sql("application_train", APPLICATION_NUMERIC_COLUMNS)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct counts of every column of the largest history table."""
    return profile.approx_distinct(read_table(spark, data_dir, "installments_payments"))


def approx_numeric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of every numeric column of the largest history table."""
    return profile.approx_quartiles(read_table(spark, data_dir, "installments_payments"))


def column_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns only in the training or only in the test applications (schemas only)."""
    train = read_table(spark, data_dir, "application_train").columns
    test = read_table(spark, data_dir, "application_test").columns
    rows = [(c, "train") for c in train if c not in set(test)] + [(c, "test") for c in test if c not in set(train)]
    return spark.createDataFrame(rows, "column_name string, only_in string")


COLUMN_DIFFERENCE_SQL = """
SELECT column_name, 'train' AS only_in FROM duckdb_columns() WHERE table_name = 'application_train'
  AND column_name NOT IN (SELECT column_name FROM duckdb_columns() WHERE table_name = 'application_test')
UNION ALL
SELECT column_name, 'test' AS only_in FROM duckdb_columns() WHERE table_name = 'application_test'
  AND column_name NOT IN (SELECT column_name FROM duckdb_columns() WHERE table_name = 'application_train')
"""


def column_dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary entries matched to the columns present in each credit table."""
    rows = []
    for name in CREDIT_TABLES:
        rows += [(name, c) for c in read_table(spark, data_dir, name).columns]
    present = spark.createDataFrame(rows, "table_name string, column_name string")
    dictionary = read_table(spark, data_dir, "column_description").select(
        F.trim("Table").alias("_table"), F.trim("Row").alias("column_name"), "row_index", "Description")
    entries = dictionary.groupBy("_table", "column_name").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.min_by("Description", "row_index").alias("description"))
    keyed = present.withColumn("_table", F.concat(F.col("table_name"), F.lit(".csv")))
    return keyed.join(entries, ["_table", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("n_entries", F.lit(0)).cast("long").alias("n_entries"),
        "description")


COLUMN_DICTIONARY_COVERAGE_SQL = """
WITH present AS (SELECT table_name, column_name FROM duckdb_columns()
                 WHERE table_name IN ({tables})),
     d AS (SELECT trim("Table") AS t, trim("Row") AS c, row_index, Description FROM column_description),
     e AS (SELECT t, c, count(*) AS n_entries, arg_min(Description, row_index) AS description FROM d GROUP BY t, c)
SELECT p.table_name, p.column_name, coalesce(e.n_entries, 0)::BIGINT AS n_entries, e.description
FROM present p LEFT JOIN e ON e.t = p.table_name || '.csv' AND e.c = p.column_name
""".format(tables=", ".join(f"'{t}'" for t in CREDIT_TABLES))


# Declared keys of the source tables.
TABLE_KEYS = {
    "application_train": ["SK_ID_CURR"],
    "application_test": ["SK_ID_CURR"],
    "bureau": ["SK_ID_BUREAU"],
    "previous_application": ["SK_ID_PREV"],
    "bureau_balance": ["SK_ID_BUREAU", "MONTHS_BALANCE"],
}


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and label counts of the keyed source tables (no side effects)."""
    out = None
    for name, keys in TABLE_KEYS.items():
        df = read_table(spark, data_dir, name)
        label = (F.col("TARGET").isNull() | ~F.col("TARGET").isin(0, 1)) if name == "application_train" else None
        part = integrity.key_report(df, name, keys, label)
        out = part if out is None else out.unionByName(part)
    return out


def validate_source_tables(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Validate keys and labels; rows with a null or repeated key are written to
    ``quarantine_dir/<table>`` (default: the ``riskframe.quarantine.dir``
    setting). Without a quarantine folder a failed key check raises
    ``DataCheckError``."""
    quarantine_dir = quarantine_dir or configured_quarantine(spark)
    report = validation_report(spark, data_dir).cache()
    failed = [r["table_name"] for r in report.where(
        (F.col("null_key_rows") > 0) | (F.col("dup_key_rows") > 0)).select("table_name").collect()]
    if failed and quarantine_dir is None:
        raise integrity.DataCheckError(f"key check failed for {', '.join(failed)}")
    if quarantine_dir is not None:
        for name in failed:
            bad = integrity.bad_key_rows(read_table(spark, data_dir, name), TABLE_KEYS[name])
            bad.write.mode("overwrite").parquet(f"{quarantine_dir.rstrip('/')}/{name}")
    return report


VALIDATE_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {' OR '.join(f'{k} IS NULL' for k in keys)})::BIGINT AS null_key_rows,
       (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM {t}
          WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)} GROUP BY {', '.join(keys)} HAVING count(*) > 1))::BIGINT
         AS dup_key_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS exact_dup_rows,
       {"count(*) FILTER (WHERE TARGET IS NULL OR TARGET NOT IN (0, 1))" if t == "application_train" else "0"}::BIGINT
         AS bad_label_rows
FROM {t}""" for t, keys in TABLE_KEYS.items())


ORPHAN_SHARE_SETTING = "riskframe.orphan.max.share"

# (child table, key column, parent table(s)) of the referential checks.
CHILD_RELATIONS = [
    ("bureau", "SK_ID_CURR", ("application_train", "application_test")),
    ("previous_application", "SK_ID_CURR", ("application_train", "application_test")),
    ("bureau_balance", "SK_ID_BUREAU", ("bureau",)),
    ("pos_cash_balance", "SK_ID_PREV", ("previous_application",)),
    ("credit_card_balance", "SK_ID_PREV", ("previous_application",)),
    ("installments_payments", "SK_ID_PREV", ("previous_application",)),
]


def orphan_keys(spark: SparkSession, data_dir: str, max_orphan_share: float | None = None,
                quarantine_dir: str | None = None) -> DataFrame:
    """Child keys and rows without a parent row, per child relation.

    With ``max_orphan_share`` set (default: the ``riskframe.orphan.max.share``
    setting), a relation whose orphan rows exceed that share of its rows has
    its orphan rows written to ``quarantine_dir`` or, without one, fails the
    run.
    """
    quarantine_dir = quarantine_dir or configured_quarantine(spark)
    if max_orphan_share is None and spark.conf.get(ORPHAN_SHARE_SETTING, None):
        max_orphan_share = float(spark.conf.get(ORPHAN_SHARE_SETTING))
    out = None
    for child_name, key, parents in CHILD_RELATIONS:
        child = read_table(spark, data_dir, child_name)
        parent = None
        for p in parents:
            keys = read_table(spark, data_dir, p).select(key)
            parent = keys if parent is None else parent.unionByName(keys)
        part = integrity.orphan_summary(child, parent, key, child_name)
        out = part if out is None else out.unionByName(part)
        if max_orphan_share is not None:
            row = part.first()
            total = child.count()
            if total and row["orphan_rows"] / total > max_orphan_share:
                if quarantine_dir is None:
                    raise integrity.DataCheckError(f"{child_name}: orphan share above {max_orphan_share}")
                integrity.orphan_rows(child, parent, key).write.mode("overwrite").parquet(
                    f"{quarantine_dir.rstrip('/')}/{child_name}")
    return out


ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{k}' AS key_column,
       (SELECT count(DISTINCT {k}) FROM {c})::BIGINT AS child_keys,
       (SELECT count(DISTINCT {k}) FROM {c} WHERE {k} IS NOT NULL AND {k} NOT IN
          (SELECT {k} FROM ({' UNION ALL '.join(f'SELECT {k} FROM {p}' for p in ps)}) WHERE {k} IS NOT NULL))::BIGINT
         AS orphan_keys,
       (SELECT count(*) FROM {c} WHERE {k} IS NOT NULL AND {k} NOT IN
          (SELECT {k} FROM ({' UNION ALL '.join(f'SELECT {k} FROM {p}' for p in ps)}) WHERE {k} IS NOT NULL))::BIGINT
         AS orphan_rows,
       (SELECT count(*) FROM {c} WHERE {k} IS NULL)::BIGINT AS null_key_rows""" for c, k, ps in CHILD_RELATIONS)


def stack_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test applications in one table; TARGET is NULL for test rows.

    A training row without a label is a data error and stops the job.
    """
    train = read_table(spark, data_dir, "application_train").withColumn("is_test", F.lit(False))
    test = read_table(spark, data_dir, "application_test").withColumn("is_test", F.lit(True))
    stacked = stack(train, test)
    if not unlabelled_train_rows(stacked).isEmpty():
        raise integrity.DataCheckError("application_train has rows without TARGET")
    return stacked


def unlabelled_train_rows(stacked: DataFrame) -> DataFrame:
    """Data errors of a stacked table: training rows without a label."""
    return stacked.where(F.col("TARGET").isNull() & ~F.col("is_test"))


STACK_APPLICATIONS_SQL = """
SELECT *, false AS is_test FROM application_train
UNION ALL BY NAME
SELECT *, true AS is_test FROM application_test
"""


def train_test_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of key checks between the training and the test applications."""
    train = read_table(spark, data_dir, "application_train").select("SK_ID_CURR", "TARGET")
    test = read_table(spark, data_dir, "application_test").select("SK_ID_CURR")
    n_train = train.agg(F.count(F.lit(1))).scalar()
    n_test = test.agg(F.count(F.lit(1))).scalar()
    n_unlabelled = train.agg(F.count_if(F.col("TARGET").isNull())).scalar()
    train_keys = train.select("SK_ID_CURR").where(F.col("SK_ID_CURR").isNotNull()).distinct()
    test_keys = test.where(F.col("SK_ID_CURR").isNotNull()).distinct()
    overlap = integrity.semi_split(train_keys, test_keys, "SK_ID_CURR").agg(F.count(F.lit(1))).scalar()
    stacked = stack(train, test)
    unlabelled_keys = stacked.where(F.col("TARGET").isNull()).select("SK_ID_CURR").distinct()
    # the two key sets are equal when neither has a key missing from the other
    missing_a = unlabelled_keys.join(test_keys, "SK_ID_CURR", "left_anti").agg(F.count(F.lit(1))).scalar()
    missing_b = test_keys.join(unlabelled_keys, "SK_ID_CURR", "left_anti").agg(F.count(F.lit(1))).scalar()
    dup_keys = (stacked.where(F.col("SK_ID_CURR").isNotNull()).groupBy("SK_ID_CURR").count()
                .where(F.col("count") > 1).agg(F.count(F.lit(1))).scalar())
    return spark.range(1).select(
        n_train.cast("long").alias("n_train"), n_test.cast("long").alias("n_test"),
        n_unlabelled.cast("long").alias("n_unlabelled"), overlap.cast("long").alias("overlap"),
        ((missing_a == 0) & (missing_b == 0)).alias("test_only_ok"), dup_keys.cast("long").alias("dup_keys"))


TRAIN_TEST_KEY_CHECK_SQL = """
WITH s AS (SELECT SK_ID_CURR, TARGET FROM application_train
           UNION ALL SELECT SK_ID_CURR, NULL AS TARGET FROM application_test),
     u AS (SELECT DISTINCT SK_ID_CURR FROM s WHERE TARGET IS NULL),
     t AS (SELECT DISTINCT SK_ID_CURR FROM application_test WHERE SK_ID_CURR IS NOT NULL)
SELECT (SELECT count(*) FROM application_train)::BIGINT AS n_train,
       (SELECT count(*) FROM application_test)::BIGINT AS n_test,
       (SELECT count(*) FROM application_train WHERE TARGET IS NULL)::BIGINT AS n_unlabelled,
       (SELECT count(*) FROM (SELECT DISTINCT SK_ID_CURR FROM application_train WHERE SK_ID_CURR IS NOT NULL
                              INTERSECT SELECT SK_ID_CURR FROM t))::BIGINT AS overlap,
       ((SELECT count(*) FROM (SELECT SK_ID_CURR FROM u EXCEPT SELECT SK_ID_CURR FROM t)) = 0
        AND (SELECT count(*) FROM (SELECT SK_ID_CURR FROM t EXCEPT SELECT SK_ID_CURR FROM u)) = 0) AS test_only_ok,
       (SELECT count(*) FROM (SELECT SK_ID_CURR FROM s WHERE SK_ID_CURR IS NOT NULL
                              GROUP BY SK_ID_CURR HAVING count(*) > 1))::BIGINT AS dup_keys
"""
