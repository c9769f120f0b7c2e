"""Per-client and per-loan roll-ups of the history tables, and the feature mart.

Each job reduces a one-to-many history table to one row per key with a
single hash aggregation (partial aggregation before the shuffle, so a hot key
such as one client holding a tenth of all instalment rows costs one partial
row per map task, not a skewed partition). The two-level roll-ups join the
already reduced child to its parent by key, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import rollup
from riskframe.sources import read_table

SENTINEL_DAYS = 365243


def bureau_loan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of bureau credits per client (PREVIOUS_LOANS_COUNT)."""
    bureau = read_table(spark, data_dir, "bureau")
    return rollup.count_per_key(bureau, "SK_ID_CURR", "SK_ID_BUREAU", "PREVIOUS_LOANS_COUNT")


BUREAU_LOAN_COUNT_SQL = """
SELECT SK_ID_CURR, count(SK_ID_BUREAU)::BIGINT AS PREVIOUS_LOANS_COUNT
FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def bureau_balance_month_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean month offset and number of months per bureau credit."""
    return rollup.bureau_month_means(read_table(spark, data_dir, "bureau_balance"))


BUREAU_BALANCE_MONTH_MEAN_SQL = """
SELECT SK_ID_BUREAU, avg(MONTHS_BALANCE::DOUBLE) AS MONTHS_BALANCE_MEAN, count(*)::BIGINT AS n_months
FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU
"""


def bureau_means_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, mean of every numeric bureau column and of each credit's month mean."""
    return rollup.bureau_means_per_client(read_table(spark, data_dir, "bureau"),
                                          read_table(spark, data_dir, "bureau_balance"))


# Numeric columns of bureau that are averaged per client, in table order.
BUREAU_NUMERIC = [
    "DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "AMT_CREDIT_MAX_OVERDUE",
    "CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE",
    "DAYS_CREDIT_UPDATE", "AMT_ANNUITY",
]

BUREAU_MEANS_PER_CLIENT_SQL = """
WITH m AS (SELECT SK_ID_BUREAU, avg(MONTHS_BALANCE::DOUBLE) AS MONTHS_BALANCE_MEAN
           FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU)
SELECT b.SK_ID_CURR, {means}, avg(m.MONTHS_BALANCE_MEAN) AS PREV_BUR_MEAN_MONTHS_BALANCE_MEAN
FROM bureau b LEFT JOIN m ON m.SK_ID_BUREAU = b.SK_ID_BUREAU
WHERE b.SK_ID_CURR IS NOT NULL GROUP BY b.SK_ID_CURR
""".format(means=", ".join(f"avg(b.{c}::DOUBLE) AS PREV_BUR_MEAN_{c}" for c in BUREAU_NUMERIC))


def installment_means_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per earlier loan, the mean of every numeric column of the payments."""
    return rollup.loan_means(read_table(spark, data_dir, "installments_payments"), "INSTALL_MEAN_")


def card_means_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per earlier loan, the mean of every numeric column of the card balances."""
    return rollup.loan_means(read_table(spark, data_dir, "credit_card_balance"), "CARD_MEAN_")


def pos_means_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per earlier loan, the mean of every numeric column of the cash/POS balances."""
    return rollup.loan_means(read_table(spark, data_dir, "pos_cash_balance"), "POS_MEAN_")


# Numeric columns of the per-loan history tables, in table order.
INSTALLMENT_NUMERIC = ["NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT",
                       "AMT_INSTALMENT", "AMT_PAYMENT"]
CARD_NUMERIC = ["MONTHS_BALANCE", "AMT_BALANCE", "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT",
                "AMT_DRAWINGS_CURRENT", "AMT_INST_MIN_REGULARITY", "AMT_PAYMENT_CURRENT", "AMT_PAYMENT_TOTAL_CURRENT",
                "AMT_RECEIVABLE_PRINCIPAL", "AMT_TOTAL_RECEIVABLE", "CNT_DRAWINGS_ATM_CURRENT",
                "CNT_DRAWINGS_CURRENT", "CNT_INSTALMENT_MATURE_CUM", "SK_DPD", "SK_DPD_DEF"]
POS_NUMERIC = ["MONTHS_BALANCE", "CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE", "SK_DPD", "SK_DPD_DEF"]
PREVIOUS_NUMERIC = ["AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_DOWN_PAYMENT", "AMT_GOODS_PRICE",
                    "HOUR_APPR_PROCESS_START", "RATE_DOWN_PAYMENT", "DAYS_DECISION", "CNT_PAYMENT",
                    "DAYS_FIRST_DUE", "DAYS_LAST_DUE", "DAYS_TERMINATION", "NFLAG_INSURED_ON_APPROVAL"]


def loan_means_sql(table: str, prefix: str, columns: list[str]) -> str:
    means = ", ".join(f"avg({c}::DOUBLE) AS {prefix}{c}" for c in columns)
    return f"SELECT SK_ID_PREV, {means} FROM {table} WHERE SK_ID_PREV IS NOT NULL GROUP BY SK_ID_PREV"


INSTALLMENT_MEANS_PER_LOAN_SQL = loan_means_sql("installments_payments", "INSTALL_MEAN_", INSTALLMENT_NUMERIC)
CARD_MEANS_PER_LOAN_SQL = loan_means_sql("credit_card_balance", "CARD_MEAN_", CARD_NUMERIC)
POS_MEANS_PER_LOAN_SQL = loan_means_sql("pos_cash_balance", "POS_MEAN_", POS_NUMERIC)


def previous_means_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, mean over earlier applications widened with the per-loan means."""
    return rollup.previous_means_per_client(
        read_table(spark, data_dir, "previous_application"), read_table(spark, data_dir, "credit_card_balance"),
        read_table(spark, data_dir, "installments_payments"), read_table(spark, data_dir, "pos_cash_balance"))


_WIDENED = ([f"CARD_MEAN_{c}" for c in CARD_NUMERIC] + [f"INSTALL_MEAN_{c}" for c in INSTALLMENT_NUMERIC]
            + [f"POS_MEAN_{c}" for c in POS_NUMERIC])

PREVIOUS_MEANS_PER_CLIENT_SQL = f"""
WITH card AS ({CARD_MEANS_PER_LOAN_SQL}),
     inst AS ({INSTALLMENT_MEANS_PER_LOAN_SQL}),
     pos AS ({POS_MEANS_PER_LOAN_SQL})
SELECT p.SK_ID_CURR, {", ".join(f"avg(p.{c}::DOUBLE) AS PREV_APPL_MEAN_{c}" for c in PREVIOUS_NUMERIC)},
       {", ".join(f"avg({c}) AS PREV_APPL_MEAN_{c}" for c in _WIDENED)}
FROM previous_application p
LEFT JOIN card ON card.SK_ID_PREV = p.SK_ID_PREV
LEFT JOIN inst ON inst.SK_ID_PREV = p.SK_ID_PREV
LEFT JOIN pos ON pos.SK_ID_PREV = p.SK_ID_PREV
WHERE p.SK_ID_CURR IS NOT NULL GROUP BY p.SK_ID_CURR
"""


def previous_application_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of earlier applications at the lender per client."""
    previous = read_table(spark, data_dir, "previous_application")
    return rollup.count_per_key(previous, "SK_ID_CURR", "SK_ID_PREV", "PREVIOUS_APPLICATION_COUNT")


PREVIOUS_APPLICATION_COUNT_SQL = """
SELECT SK_ID_CURR, count(SK_ID_PREV)::BIGINT AS PREVIOUS_APPLICATION_COUNT
FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit/income, annuity/income, annuity/credit and employment/age per client."""
    cols = ["SK_ID_CURR", "AMT_CREDIT", "AMT_INCOME_TOTAL", "AMT_ANNUITY", "DAYS_EMPLOYED", "DAYS_BIRTH"]
    apps = rollup.stack(read_table(spark, data_dir, "application_train").select(*cols),
                        read_table(spark, data_dir, "application_test").select(*cols))
    return rollup.add_ratios(apps).select("SK_ID_CURR", *rollup.RATIO_FEATURES)


RATIO_FEATURES_SQL = """
WITH a AS (SELECT SK_ID_CURR, AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, DAYS_EMPLOYED, DAYS_BIRTH
           FROM application_train
           UNION ALL SELECT SK_ID_CURR, AMT_CREDIT, AMT_INCOME_TOTAL, AMT_ANNUITY, DAYS_EMPLOYED, DAYS_BIRTH
           FROM application_test)
SELECT SK_ID_CURR, AMT_CREDIT::DOUBLE / nullif(AMT_INCOME_TOTAL, 0) AS CREDIT_INCOME_PERCENT,
       AMT_ANNUITY::DOUBLE / nullif(AMT_INCOME_TOTAL, 0) AS ANNUITY_INCOME_PERCENT,
       AMT_ANNUITY::DOUBLE / nullif(AMT_CREDIT, 0) AS CREDIT_TERM,
       DAYS_EMPLOYED::DOUBLE / nullif(DAYS_BIRTH, 0) AS DAYS_EMPLOYED_PERCENT
FROM a
"""


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAYS_EMPLOYED with the 365243 sentinel replaced by NULL, and the flag of replaced rows."""
    cols = ["SK_ID_CURR", "DAYS_EMPLOYED"]
    apps = rollup.stack(
        read_table(spark, data_dir, "application_train").select(*cols).withColumn("is_test", F.lit(False)),
        read_table(spark, data_dir, "application_test").select(*cols).withColumn("is_test", F.lit(True)))
    out = rollup.sentinel_to_null(apps, "DAYS_EMPLOYED", SENTINEL_DAYS, "DAYS_EMPLOYED_ANOM")
    return out.select("SK_ID_CURR", "is_test", "DAYS_EMPLOYED", "DAYS_EMPLOYED_ANOM")


SENTINEL_TO_NULL_SQL = """
WITH a AS (SELECT SK_ID_CURR, DAYS_EMPLOYED, false AS is_test FROM application_train
           UNION ALL SELECT SK_ID_CURR, DAYS_EMPLOYED, true AS is_test FROM application_test)
SELECT SK_ID_CURR, is_test, CASE WHEN DAYS_EMPLOYED = 365243 THEN NULL ELSE DAYS_EMPLOYED END AS DAYS_EMPLOYED,
       coalesce(DAYS_EMPLOYED = 365243, false) AS DAYS_EMPLOYED_ANOM
FROM a
"""


def build_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client feature mart: stacked applications, bureau and earlier-application
    counts and means, and the four ratio features; one row per client."""
    t = {name: read_table(spark, data_dir, name) for name in (
        "application_train", "application_test", "bureau", "bureau_balance", "previous_application",
        "pos_cash_balance", "credit_card_balance", "installments_payments")}
    return rollup.feature_mart(t["application_train"], t["application_test"], t["bureau"], t["bureau_balance"],
                               t["previous_application"], t["pos_cash_balance"], t["credit_card_balance"],
                               t["installments_payments"])


CLIENT_FEATURE_MART_SQL = f"""
WITH a AS (SELECT *, false AS is_test FROM application_train
           UNION ALL BY NAME SELECT *, true AS is_test FROM application_test),
     bc AS ({BUREAU_LOAN_COUNT_SQL}),
     bm AS ({BUREAU_MEANS_PER_CLIENT_SQL}),
     pc AS ({PREVIOUS_APPLICATION_COUNT_SQL}),
     pm AS ({PREVIOUS_MEANS_PER_CLIENT_SQL})
SELECT a.*, bc.PREVIOUS_LOANS_COUNT, bm.* EXCLUDE (SK_ID_CURR), pc.PREVIOUS_APPLICATION_COUNT,
       pm.* EXCLUDE (SK_ID_CURR),
       a.AMT_CREDIT::DOUBLE / nullif(a.AMT_INCOME_TOTAL, 0) AS CREDIT_INCOME_PERCENT,
       a.AMT_ANNUITY::DOUBLE / nullif(a.AMT_INCOME_TOTAL, 0) AS ANNUITY_INCOME_PERCENT,
       a.AMT_ANNUITY::DOUBLE / nullif(a.AMT_CREDIT, 0) AS CREDIT_TERM,
       a.DAYS_EMPLOYED::DOUBLE / nullif(a.DAYS_BIRTH, 0) AS DAYS_EMPLOYED_PERCENT
FROM a LEFT JOIN bc ON bc.SK_ID_CURR = a.SK_ID_CURR LEFT JOIN bm ON bm.SK_ID_CURR = a.SK_ID_CURR
     LEFT JOIN pc ON pc.SK_ID_CURR = a.SK_ID_CURR LEFT JOIN pm ON pm.SK_ID_CURR = a.SK_ID_CURR
"""


def client_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client feature mart (see ``build_feature_mart``)."""
    return build_feature_mart(spark, data_dir)
