"""Jobs over the payment and status history of earlier credits, and the drift check of the applications.

Each job takes the Spark session and the folder holding the Parquet tables.
The ``*_SQL`` constants state the same results in SQL over views named like
the tables, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.exprs import numeric_columns
from riskframe.operators.ranking import values_at
from riskframe.sources import read_table

INSTALMENT_KEY = ["SK_ID_CURR", "SK_ID_PREV", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT",
                  "AMT_INSTALMENT"]
# Amounts are rounded to cents; a payment is short from half a cent on.
SHORT_BY = 0.005
# Shares below this count as this, so that a group missing on one side gives a finite index.
LEAST_SHARE = 0.0001


def repayment_history_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and short instalments, worst delay, and amounts due and paid of every client.

    Rows delivered twice count once, and payments of one instalment are added
    up before it is judged. All groupings combine inside the tasks first, so
    a client with a large share of the rows is no burden to one of them.
    """
    payments = read_table(spark, data_dir, "installments_payments").select(
        *INSTALMENT_KEY, "DAYS_ENTRY_PAYMENT", "AMT_PAYMENT").distinct()
    instalments = payments.groupBy(*INSTALMENT_KEY).agg(
        F.coalesce(F.sum("AMT_PAYMENT"), F.lit(0.0)).alias("paid"),
        F.greatest(F.max(F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")), F.lit(0)).cast("double").alias("late"))
    return instalments.groupBy("SK_ID_CURR").agg(
        F.count("*").alias("instalments"), F.count_if(F.col("late") > 0).alias("late_instalments"),
        F.count_if(F.col("paid") < F.col("AMT_INSTALMENT") - SHORT_BY).alias("short_instalments"),
        F.max("late").alias("max_days_late"), F.sum(F.col("AMT_INSTALMENT").cast("double")).alias("amt_due"),
        F.sum("paid").alias("amt_paid"))


REPAYMENT_HISTORY_PER_CLIENT_SQL = """
WITH i AS (SELECT {key}, coalesce(sum(AMT_PAYMENT), 0) AS paid,
                  greatest(coalesce(max(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT), 0), 0)::DOUBLE AS late
           FROM (SELECT DISTINCT * FROM installments_payments) GROUP BY {key})
SELECT SK_ID_CURR, count(*)::BIGINT AS instalments, count(*) FILTER (WHERE late > 0)::BIGINT AS late_instalments,
       count(*) FILTER (WHERE paid < AMT_INSTALMENT - 0.005)::BIGINT AS short_instalments, max(late) AS max_days_late,
       sum(AMT_INSTALMENT) AS amt_due, sum(paid) AS amt_paid
FROM i GROUP BY SK_ID_CURR
""".format(key=", ".join(INSTALMENT_KEY))


def bureau_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often a credit moves from one monthly status to each status in the next month."""
    months = read_table(spark, data_dir, "bureau_balance").select("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS")
    before = months.select("SK_ID_BUREAU", (F.col("MONTHS_BALANCE") + 1).alias("MONTHS_BALANCE"),
                           F.col("STATUS").alias("from_status"))
    counts = (before.join(months, ["SK_ID_BUREAU", "MONTHS_BALANCE"])
              .groupBy("from_status", F.col("STATUS").alias("to_status")).agg(F.count("*").alias("transitions")))
    totals = counts.groupBy(F.col("from_status").alias("status")).agg(F.sum("transitions").alias("total"))
    return counts.join(totals, F.col("from_status").eqNullSafe(F.col("status"))).select(
        "from_status", "to_status", "transitions", (F.col("transitions") / F.col("total")).alias("share"))


BUREAU_STATUS_TRANSITIONS_SQL = """
WITH t AS (SELECT a.STATUS AS from_status, b.STATUS AS to_status, count(*) AS n
           FROM bureau_balance a JOIN bureau_balance b
             ON a.SK_ID_BUREAU = b.SK_ID_BUREAU AND b.MONTHS_BALANCE = a.MONTHS_BALANCE + 1 GROUP BY ALL)
SELECT from_status, to_status, n::BIGINT AS transitions, n / sum(n) OVER (PARTITION BY from_status) AS share FROM t
"""


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of every application column between train and test.

    Texts are compared by value and numbers by the tenths of the training
    rows; NULL is a group of its own. Both tables are reduced to counts per
    value before anything is sorted or joined.
    """
    train, test = (read_table(spark, data_dir, f"application_{t}") for t in ("train", "test"))
    shared = [c for c in train.columns if c in set(test.columns) and c != "SK_ID_CURR"]
    numbers = [c for c in numeric_columns(train) if c in shared]
    texts = [c for c in shared if c not in numbers]
    sides = [(train, "train"), (test, "test")]

    def counted(columns: list[str], kind: str) -> DataFrame:
        parts = [df.select(*[F.col(c).cast(kind).alias(c) for c in columns]).unpivot([], columns, "column_name", "value")
                 .groupBy("column_name", "value").agg(F.count("*").alias(side)) for df, side in sides]
        return parts[0].unionByName(parts[1], allowMissingColumns=True)

    values = counted(numbers, "double")
    # the smallest value with at least i tenths of the rows up to it
    known = train.select(*[F.col(c).cast("double").alias(c) for c in numbers]).unpivot([], numbers, "column_name", "value")
    limits = (values_at(known, ["column_name"], "value", [(i / 10, F.ceil(F.col("_n") * i / 10) - 1) for i in range(1, 10)])
              .groupBy(F.col("column_name").alias("of")).agg(F.collect_set("value").alias("limits")))
    group = F.size(F.filter(F.coalesce("limits", F.array().cast("array<double>")), lambda v: v < F.col("value")))
    # at most nine limits for each column
    placed = values.join(F.broadcast(limits), F.col("column_name") == F.col("of"), "left").select(
        "column_name", F.when(F.col("value").isNotNull(), group.cast("string")).alias("value"), "train", "test")
    sizes = [F.lit(df.count()) for df, _ in sides]
    groups = placed.unionByName(counted(texts, "string")).groupBy("column_name", "value").agg(
        *[F.greatest(F.coalesce(F.try_divide(F.coalesce(F.sum(side), F.lit(0)), size), F.lit(0.0)), F.lit(LEAST_SHARE))
          .alias(name) for (_, side), size, name in zip(sides, sizes, "pq", strict=True)])
    index = F.sum((F.col("q") - F.col("p")) * F.ln(F.col("q") / F.col("p")))
    found = groups.groupBy("column_name").agg(
        F.when((sizes[0] > 0) & (sizes[1] > 0), index).alias("psi"), F.count("*").cast("int").alias("groups"))
    names = spark.createDataFrame([(c,) for c in shared], "column_name string")
    return names.join(found, "column_name", "left").fillna(0, ["groups"])
