"""Roll-up of one-to-many history tables into one row per key.

Each child table is reduced to one row per parent key *before* it is joined
(aggregate, then join), so no join fans out. Means skip NULLs; a key whose
values are all NULL gets NULL. A two-level roll-up (grandchild -> child ->
root) is a mean of means: every child row weighs the same whatever the number
of its grandchild rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.exprs import numeric_columns, safe_div


def count_per_key(df: DataFrame, key: str, counted: str, name: str) -> DataFrame:
    """key, name = number of rows with a non-null ``counted`` (NULL keys dropped)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.col(counted)).cast("long").alias(name)))


def mean_per_key(df: DataFrame, key: str, value: str, name: str, with_count: str | None = None) -> DataFrame:
    """key, name = mean of the non-null values of ``value`` per key."""
    aggs = [F.avg(F.col(value).cast("double")).alias(name)]
    if with_count:
        aggs.append(F.count(F.lit(1)).cast("long").alias(with_count))
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def mean_all_numeric(df: DataFrame, key: str, prefix: str, exclude: Sequence[str] = ()) -> DataFrame:
    """key, prefix+c = mean per key of every numeric column c except the key and ``exclude``."""
    cols = numeric_columns(df, exclude=[key, *exclude])
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(*[F.avg(F.col(c).cast("double")).alias(prefix + c) for c in cols]))


def enrich(df: DataFrame, features: DataFrame, key: str) -> DataFrame:
    """LEFT join of per-key features; the right side has one row per key, so the
    row count of ``df`` is unchanged. AQE picks broadcast or sort-merge from
    the runtime size of ``features``."""
    return df.join(features, key, "left")


def stack(first: DataFrame, second: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing on one side are NULL there."""
    return first.unionByName(second, allowMissingColumns=True)


def bureau_month_means(bureau_balance: DataFrame) -> DataFrame:
    """SK_ID_BUREAU, MONTHS_BALANCE_MEAN, n_months."""
    return mean_per_key(bureau_balance, "SK_ID_BUREAU", "MONTHS_BALANCE", "MONTHS_BALANCE_MEAN",
                        with_count="n_months")


def bureau_means_per_client(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Per client: PREV_BUR_MEAN_<c> over bureau rows, including each credit's month mean."""
    months = bureau_month_means(bureau_balance).select("SK_ID_BUREAU", "MONTHS_BALANCE_MEAN")
    full = enrich(bureau, months, "SK_ID_BUREAU")
    return mean_all_numeric(full, "SK_ID_CURR", "PREV_BUR_MEAN_", exclude=["SK_ID_BUREAU"])


def loan_means(child: DataFrame, prefix: str) -> DataFrame:
    """Per earlier loan (SK_ID_PREV): prefix+c mean of every numeric column."""
    return mean_all_numeric(child, "SK_ID_PREV", prefix, exclude=["SK_ID_CURR"])


def previous_means_per_client(previous: DataFrame, card: DataFrame, installments: DataFrame,
                              pos: DataFrame) -> DataFrame:
    """Per client: PREV_APPL_MEAN_<c> over earlier applications widened with per-loan means."""
    wide = previous
    for child, prefix in ((card, "CARD_MEAN_"), (installments, "INSTALL_MEAN_"), (pos, "POS_MEAN_")):
        wide = enrich(wide, loan_means(child, prefix), "SK_ID_PREV")
    return mean_all_numeric(wide, "SK_ID_CURR", "PREV_APPL_MEAN_", exclude=["SK_ID_PREV"])


RATIO_FEATURES = {
    "CREDIT_INCOME_PERCENT": ("AMT_CREDIT", "AMT_INCOME_TOTAL"),
    "ANNUITY_INCOME_PERCENT": ("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    "CREDIT_TERM": ("AMT_ANNUITY", "AMT_CREDIT"),
    "DAYS_EMPLOYED_PERCENT": ("DAYS_EMPLOYED", "DAYS_BIRTH"),
}


def add_ratios(df: DataFrame) -> DataFrame:
    """The four ratio features; NULL when a side is NULL or the divisor is 0."""
    return df.withColumns({name: safe_div(num, den) for name, (num, den) in RATIO_FEATURES.items()})


def feature_mart(train: DataFrame, test: DataFrame, bureau: DataFrame, bureau_balance: DataFrame,
                 previous: DataFrame, pos: DataFrame, card: DataFrame, installments: DataFrame) -> DataFrame:
    """One row per client of train and test: application columns, bureau and
    previous-application counts and means, and the ratio features.

    The per-client tables are all keyed by SK_ID_CURR, so the chain of left
    joins keeps one row per client; ``is_test`` marks the source table.
    """
    apps = stack(train.withColumn("is_test", F.lit(False)), test.withColumn("is_test", F.lit(True)))
    mart = enrich(apps, count_per_key(bureau, "SK_ID_CURR", "SK_ID_BUREAU", "PREVIOUS_LOANS_COUNT"), "SK_ID_CURR")
    mart = enrich(mart, bureau_means_per_client(bureau, bureau_balance), "SK_ID_CURR")
    mart = enrich(mart, count_per_key(previous, "SK_ID_CURR", "SK_ID_PREV", "PREVIOUS_APPLICATION_COUNT"),
                  "SK_ID_CURR")
    mart = enrich(mart, previous_means_per_client(previous, card, installments, pos), "SK_ID_CURR")
    return add_ratios(mart)


def sentinel_to_null(df: DataFrame, column: str, sentinel: int, flag: str) -> DataFrame:
    """``flag`` = (column == sentinel), false for NULL; the sentinel becomes NULL."""
    is_sentinel = F.coalesce(F.col(column) == F.lit(sentinel), F.lit(False))
    return df.withColumns({flag: is_sentinel, column: F.when(~is_sentinel, F.col(column))})
