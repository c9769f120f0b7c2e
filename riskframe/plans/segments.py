"""Default rates by client segment, by age band and of earlier credits.

Rates are percentages; shares use the denominators named in each job. Joins
that bring the current outcome to earlier credits are inner joins on
SK_ID_CURR with the label side reduced to (SK_ID_CURR, TARGET); the per-value
counts are then a single grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.exprs import age_years, percent, rate_or_zero
from riskframe.operators.segments import (
    equal_width_histogram,
    flag_rates,
    rate_by_bin,
    segment_rates,
    segment_report,
)
from riskframe.sources import read_table

SENTINEL_DAYS = 365243

# Client category columns of the segment report.
SEGMENT_COLUMNS = [
    "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "NAME_FAMILY_STATUS", "NAME_INCOME_TYPE",
    "OCCUPATION_TYPE", "NAME_EDUCATION_TYPE", "NAME_HOUSING_TYPE",
]

# Listed family statuses of the fixed-domain report, in display order.
FAMILY_STATUS_DOMAIN = ["Single / not married", "Married", "Civil marriage", "Widow", "Separated", "Unknown"]


def default_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, shares and default rates per value of each client category column."""
    return segment_rates(read_table(spark, data_dir, "application_train"), SEGMENT_COLUMNS)


DEFAULT_RATE_BY_SEGMENT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE TARGET = 1)::BIGINT AS n_default,
       100.0 * count(*) / (SELECT count(*) FROM application_train) AS share_of_rows,
       100.0 * count(*) / (SELECT count({c}) FROM application_train) AS share_of_nonnull,
       100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate,
       100.0 * count(*) FILTER (WHERE TARGET = 1) / (SELECT count(*) FROM application_train) AS defaults_of_all_rows,
       coalesce(100.0 * count(*) FILTER (WHERE TARGET = 1)
                / nullif((SELECT count(*) FROM application_train WHERE TARGET = 1), 0), 0) AS share_of_defaults
FROM application_train WHERE {c} IS NOT NULL GROUP BY {c}""" for c in SEGMENT_COLUMNS)


def family_status_fixed_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients and default rate for each listed family status, absent ones included."""
    rep = segment_report(read_table(spark, data_dir, "application_train"), "NAME_FAMILY_STATUS",
                         domain=FAMILY_STATUS_DOMAIN)
    return rep.select("NAME_FAMILY_STATUS", "n", "n_default", "default_rate", "share_of_rows")


FAMILY_STATUS_FIXED_DOMAIN_SQL = """
WITH d(v) AS (VALUES {values})
SELECT d.v AS NAME_FAMILY_STATUS, count(a.SK_ID_CURR)::BIGINT AS n,
       count(*) FILTER (WHERE a.TARGET = 1)::BIGINT AS n_default,
       coalesce(100.0 * count(*) FILTER (WHERE a.TARGET = 1) / nullif(count(a.SK_ID_CURR), 0), 0) AS default_rate,
       100.0 * count(a.SK_ID_CURR) / (SELECT count(*) FROM application_train) AS share_of_rows
FROM d LEFT JOIN (SELECT SK_ID_CURR, TARGET, NAME_FAMILY_STATUS, 1 AS one FROM application_train) a
  ON a.NAME_FAMILY_STATUS = d.v
GROUP BY d.v
""".format(values=", ".join("('" + v + "')" for v in FAMILY_STATUS_DOMAIN))


def days_employed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients with the 365243 employment sentinel versus the others."""
    apps = read_table(spark, data_dir, "application_train")
    flag = F.coalesce(F.col("DAYS_EMPLOYED") == SENTINEL_DAYS, F.lit(False))
    return flag_rates(apps, flag, "anomalous")


DAYS_EMPLOYED_ANOMALIES_SQL = """
SELECT coalesce(DAYS_EMPLOYED = 365243, false) AS anomalous, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE TARGET = 1)::BIGINT AS n_default,
       100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate_pct,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM application_train GROUP BY 1
"""


def _labelled_children(spark: SparkSession, data_dir: str, child: str, column: str) -> DataFrame:
    """Child rows counted per (client, category), then given the client's label.

    Counting before the join turns a client with a very large history into a
    handful of rows, so the join never meets a hot key; ``_w`` carries the
    number of child rows each joined row stands for.
    """
    labels = read_table(spark, data_dir, "application_train").select("SK_ID_CURR", "TARGET")
    counted = (read_table(spark, data_dir, child).groupBy("SK_ID_CURR", column)
               .agg(F.count(F.lit(1)).alias("_w")))
    return counted.join(labels, "SK_ID_CURR", "inner")


def _child_defaults(joined: DataFrame, column: str, nonnull_denominators: bool) -> DataFrame:
    rep = segment_report(joined, column, nonnull_denominators=nonnull_denominators, weight_col="_w")
    return rep.select(column, "n", "n_default", percent("n_default", "n").alias("default_rate"),
                      "share_of_rows", "share_of_defaults")


def previous_contract_type_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications per contract type with the current outcome of their client."""
    joined = _labelled_children(spark, data_dir, "previous_application", "NAME_CONTRACT_TYPE")
    return _child_defaults(joined, "NAME_CONTRACT_TYPE", nonnull_denominators=False)


def previous_client_type_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier applications per client type with the current outcome of their client."""
    joined = _labelled_children(spark, data_dir, "previous_application", "NAME_CLIENT_TYPE")
    return _child_defaults(joined, "NAME_CLIENT_TYPE", nonnull_denominators=True)


def _child_defaults_sql(child: str, column: str, nonnull: bool) -> str:
    scope = f"WHERE {column} IS NOT NULL" if nonnull else ""
    return f"""
WITH j AS (SELECT c.{column}, a.TARGET FROM {child} c JOIN application_train a ON a.SK_ID_CURR = c.SK_ID_CURR)
SELECT {column}, count(*)::BIGINT AS n, count(*) FILTER (WHERE TARGET = 1)::BIGINT AS n_default,
       100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate,
       100.0 * count(*) / (SELECT count(*) FROM j {scope}) AS share_of_rows,
       coalesce(100.0 * count(*) FILTER (WHERE TARGET = 1)
                / nullif((SELECT count(*) FROM j WHERE TARGET = 1 {'AND ' + column + ' IS NOT NULL' if nonnull else ''}),
                         0), 0) AS share_of_defaults
FROM j WHERE {column} IS NOT NULL GROUP BY {column}
"""


PREVIOUS_CONTRACT_TYPE_DEFAULTS_SQL = _child_defaults_sql("previous_application", "NAME_CONTRACT_TYPE", False)
PREVIOUS_CLIENT_TYPE_DEFAULTS_SQL = _child_defaults_sql("previous_application", "NAME_CLIENT_TYPE", True)


def bureau_status_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bureau credits per status with the current outcome of their holder."""
    joined = _labelled_children(spark, data_dir, "bureau", "CREDIT_ACTIVE")
    rep = segment_report(joined, "CREDIT_ACTIVE", weight_col="_w")
    return rep.select("CREDIT_ACTIVE", "n", "n_default", rate_or_zero("n_default", "n").alias("default_rate"),
                      "share_of_rows")


BUREAU_STATUS_DEFAULTS_SQL = """
WITH j AS (SELECT b.CREDIT_ACTIVE, a.TARGET FROM bureau b JOIN application_train a ON a.SK_ID_CURR = b.SK_ID_CURR)
SELECT CREDIT_ACTIVE, count(*)::BIGINT AS n, count(*) FILTER (WHERE TARGET = 1)::BIGINT AS n_default,
       100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS default_rate,
       100.0 * count(*) / (SELECT count(*) FROM j) AS share_of_rows
FROM j WHERE CREDIT_ACTIVE IS NOT NULL GROUP BY CREDIT_ACTIVE
"""


def default_rate_by_age_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and mean age per five-year band from 20 to 70 (right-closed)."""
    apps = read_table(spark, data_dir, "application_train")
    rep = rate_by_bin(apps, age_years("DAYS_BIRTH"), 20.0, 5.0, 10)
    return rep.select("bin_no", "label", "n", "default_rate", F.col("mean_value").alias("mean_age"))


DEFAULT_RATE_BY_AGE_BIN_SQL = """
WITH a AS (SELECT abs(DAYS_BIRTH) / 365.0 AS age, TARGET FROM application_train),
     b AS (SELECT CASE WHEN age > 20 AND age <= 70 THEN greatest(ceil((age - 20) / 5), 1)::INT END AS bin_no,
                  age, TARGET FROM a),
     s AS (SELECT bin_no, count(*) AS n, avg(TARGET::DOUBLE) AS default_rate, avg(age) AS mean_age
           FROM b WHERE bin_no IS NOT NULL GROUP BY bin_no)
SELECT r.bin_no::INT AS bin_no,
       '(' || printf('%.1f', (20 + 5 * (r.bin_no - 1))::DOUBLE) || ', ' || printf('%.1f', (20 + 5 * r.bin_no)::DOUBLE) || ']' AS label,
       coalesce(s.n, 0)::BIGINT AS n, s.default_rate, s.mean_age
FROM range(1, 11) r(bin_no) LEFT JOIN s ON s.bin_no = r.bin_no
"""


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty equal-width bins of client age in years over the observed range."""
    apps = read_table(spark, data_dir, "application_train")
    return equal_width_histogram(apps, age_years("DAYS_BIRTH"), 50)


def days_employed_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of the employment offset without the 365243 sentinel."""
    apps = read_table(spark, data_dir, "application_train")
    value = F.when(F.col("DAYS_EMPLOYED") != SENTINEL_DAYS, F.col("DAYS_EMPLOYED"))
    return equal_width_histogram(apps, value, 30)


def histogram_sql(value_sql: str, source: str, bins: int) -> str:
    """SQL of ``equal_width_histogram``."""
    return f"""
WITH v AS (SELECT ({value_sql})::DOUBLE AS x FROM {source}),
     k AS (SELECT x FROM v WHERE x IS NOT NULL),
     m AS (SELECT min(x) AS lo, max(x) AS hi FROM k),
     c AS (SELECT CASE WHEN m.hi = m.lo THEN 1
                       ELSE least(floor((k.x - m.lo) / ((m.hi - m.lo) / {bins}.0))::INT + 1, {bins}) END AS bin_no,
                  count(*) AS n
           FROM k, m GROUP BY 1)
SELECT r.bin_no::INT AS bin_no, m.lo + (r.bin_no - 1) * ((m.hi - m.lo) / {bins}.0) AS bin_lo,
       CASE WHEN r.bin_no = {bins} THEN m.hi ELSE m.lo + r.bin_no * ((m.hi - m.lo) / {bins}.0) END AS bin_hi,
       coalesce(c.n, 0)::BIGINT AS n
FROM range(1, {bins + 1}) r(bin_no) CROSS JOIN m LEFT JOIN c ON c.bin_no = r.bin_no
"""


AGE_HISTOGRAM_SQL = histogram_sql("abs(DAYS_BIRTH) / 365.0", "application_train", 50)
DAYS_EMPLOYED_HISTOGRAM_SQL = histogram_sql(
    "CASE WHEN DAYS_EMPLOYED <> 365243 THEN DAYS_EMPLOYED END", "application_train", 30)
