"""Encoding, imputation and polynomial features, as fit/transform pairs.

``fit_*`` runs one aggregate over the training table and returns a small
fitted value (codes, vocabularies, fill values) whose size depends on the
number of columns and categories, not on the number of rows;
``apply_*`` / ``transform`` is a column expression applied to any table, so
train and test are encoded the same way in one lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.operators.ranking import exact_quantiles_wide


class EncodingError(ValueError):
    """A category value was not seen at fit time, or a two-valued column has more."""


@dataclass(frozen=True)
class BinaryCodes:
    """Per column, the two (or fewer) training values in ascending order: code = position."""

    codes: dict[str, tuple[str, ...]]

    def expression(self, column: str) -> Column:
        values = self.codes[column]
        expr = F.lit(None).cast("int")
        for code, value in reversed(list(enumerate(values))):
            expr = F.when(F.col(column) == F.lit(value), F.lit(code)).otherwise(expr)
        return expr

    def transform(self, df: DataFrame) -> DataFrame:
        self.check(df)
        return df.withColumns({c: self.expression(c) for c in self.codes})

    def check(self, df: DataFrame) -> None:
        """Raise when a non-null value of an encoded column is not a learned value."""
        unseen = [F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*vals)).alias(c) if vals
                  else F.count(F.col(c)).alias(c) for c, vals in self.codes.items()]
        row = df.agg(*unseen).first()
        bad = [c for c in self.codes if row[c]]
        if bad:
            raise EncodingError(f"values not seen at fit time in {', '.join(bad)}")


def value_summary(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """Per text column: distinct non-null count, whether a NULL occurs, smallest and largest value.

    One grouping over unpivoted (column, value) pairs, then one per column.
    """
    cols = list(columns)
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    per_col = per_value.groupBy("column_name").agg(
        F.count("value").alias("n"), F.max(F.col("value").isNull()).alias("has_null"),
        F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    found = {r["column_name"]: r.asDict() for r in per_col}
    return {c: found.get(c, {"n": 0, "has_null": False, "lo": None, "hi": None}) for c in cols}


def fit_binary_codes(train: DataFrame, columns: Sequence[str], summary: dict[str, dict] | None = None) -> BinaryCodes:
    """Learn 0/1 codes: the distinct non-null values sorted by exact text.

    Fails when a column has more than two distinct values. ``summary`` is the
    result of ``value_summary`` where it is at hand.
    """
    cols = list(columns)
    summary = summary or (value_summary(train, cols) if cols else {})
    codes = {}
    for c in cols:
        n = summary[c]["n"]
        if n > 2:
            raise EncodingError(f"{c} has {n} values, more than two")
        codes[c] = tuple(sorted({v for v in (summary[c]["lo"], summary[c]["hi"]) if v is not None},
                                key=lambda s: s.encode("utf-8")))
    return BinaryCodes(codes)


def split_text_columns(summary: dict[str, dict]) -> tuple[list[str], list[str]]:
    """(two-code columns, one-hot columns) of summarised text columns.

    A column is two-code when its distinct non-null values plus one for
    NULL (when present) are at most two.
    """
    binary, multi = [], []
    for c in summary:
        size = summary[c]["n"] + (1 if summary[c]["has_null"] else 0)
        (binary if size <= 2 else multi).append(c)
    return binary, multi


@dataclass(frozen=True)
class OneHotVocabulary:
    """Kept (column, value) pairs in column order, values in byte order.

    ``taken`` names columns that the indicators must not replace.
    """

    pairs: tuple[tuple[str, str], ...]
    taken: tuple[str, ...] = ()

    @property
    def features(self) -> list[str]:
        """One column name per pair: column_value, with an ending where Spark could not tell two names apart.

        Spark ignores case in column names, and reads dots and backticks in them.
        """
        used, names = {c.lower() for c in self.taken}, []
        for column, value in self.pairs:
            plain = f"{column}_{value}".replace(".", "_").replace("`", "_")
            name, n = plain, 1
            while name.lower() in used:
                n += 1
                name = f"{plain}_{n}"
            used.add(name.lower())
            names.append(name)
        return names

    def indicator(self, column: str, value: str) -> Column:
        return F.coalesce((F.col(column) == F.lit(value)).cast("int"), F.lit(0))

    def transform_wide(self, df: DataFrame, drop_source: bool = True) -> DataFrame:
        """One 0/1 column per kept pair, named by ``features``."""
        out = df.withColumns({name: self.indicator(c, v)
                              for name, (c, v) in zip(self.features, self.pairs, strict=True)})
        if drop_source:
            out = out.drop(*sorted({c for c, _ in self.pairs}))
        return out


def one_hot_long(df: DataFrame, key: str, kept: DataFrame) -> DataFrame:
    """(key, feature, indicator): one row per row of ``df`` and kept (column_name, value) pair.

    ``feature`` is the exact text column_value; NULL gives 0 for all values.
    The vocabulary stays a table, so it may have any size.
    """
    cols = [r["column_name"] for r in kept.select("column_name").distinct().collect()]
    if not cols:
        return df.select(key, F.lit("").alias("feature"), F.lit(0).alias("indicator")).limit(0)
    rows = df.select(key, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot([key], cols, "column_name", "own")
    return rows.join(kept, "column_name").select(
        key, F.concat_ws("_", "column_name", "value").alias("feature"),
        F.coalesce((F.col("own") == F.col("value")).cast("int"), F.lit(0)).alias("indicator"))


def shared_values(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value): non-null values of each column that occur in both ``train`` and ``test``.

    Distinct pairs of each side come from one grouping; the intersection is a
    semi join.
    """
    cols = list(columns)
    if not cols:
        return train.sparkSession.createDataFrame([], "column_name string, value string")

    def pairs(df: DataFrame) -> DataFrame:
        return (df.select(*[F.col(c).cast("string").alias(c) for c in cols])
                .unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n")).drop("_n"))

    return pairs(train).join(pairs(test), ["column_name", "value"], "left_semi")


def fit_one_hot(train: DataFrame, test: DataFrame, columns: Sequence[str]) -> OneHotVocabulary:
    """Vocabulary of the values that both tables share, for one column per value.

    It is read on the driver, as the names of the columns to add are needed there.
    """
    cols = list(columns)
    found = shared_values(train, test, cols).collect()
    by_col: dict[str, list[str]] = {c: [] for c in cols}
    for r in found:
        by_col[r["column_name"]].append(r["value"])
    ordered = [(c, v) for c in cols for v in sorted(by_col[c], key=lambda s: s.encode("utf-8"))]
    return OneHotVocabulary(tuple(ordered), tuple(train.columns))


def fit_means(train: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Mean of the non-null values of each column (None when all are null)."""
    cols = list(columns)
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fit_medians(train: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column (mean of the two middle values for an even count)."""
    cols = list(columns)
    q = exact_quantiles_wide(train, cols, [0.5]).collect()
    found = {r["column_name"]: r["q"] for r in q}
    return {c: found.get(c) for c in cols}


def fill_values(df: DataFrame, values: dict[str, float | str | None]) -> DataFrame:
    """Replace NULLs by the fitted value; columns whose value is None stay as they are."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items() if v is not None})


def monomial_name(names: Sequence[str], powers: Sequence[int]) -> str:
    """'1' for the constant, else 'a^2 b' style: factors in column order."""
    parts = []
    for name, p in zip(names, powers):
        if p == 1:
            parts.append(name)
        elif p > 1:
            parts.append(f"{name}^{p}")
    return " ".join(parts) if parts else "1"


def polynomial_terms(columns: Sequence[str], degree: int) -> list[tuple[str, tuple[int, ...]]]:
    """All monomials up to ``degree`` (constant first), by degree then in
    combinations-with-replacement order of the columns."""
    cols = list(columns)
    terms = []
    for d in range(degree + 1):
        for combo in combinations_with_replacement(range(len(cols)), d):
            powers = [0] * len(cols)
            for i in combo:
                powers[i] += 1
            terms.append((monomial_name(cols, powers), tuple(powers)))
    return terms


def polynomial_features(df: DataFrame, columns: Sequence[str], degree: int = 3,
                        keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus one column per monomial of ``columns`` up to ``degree``."""
    cols = list(columns)
    exprs = []
    for name, powers in polynomial_terms(cols, degree):
        e = F.lit(1.0)
        for c, p in zip(cols, powers):
            for _ in range(p):
                e = e * F.col(c).cast("double")
        exprs.append(e.alias(name))
    return df.select(*keep, *exprs)
