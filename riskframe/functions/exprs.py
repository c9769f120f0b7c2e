"""Shared column expressions.

Spark 4 runs with ANSI semantics: ``x / 0`` and ``corr`` of a constant column
raise. The helpers here return NULL instead, which is the library's rule for
undefined values (ratios, rates, correlations).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double, NULL when either side is NULL or den is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def percent(num: str | Column, den: str | Column) -> Column:
    """100 * num / den, NULL when den is 0."""
    return safe_div(col_of(num).cast("double") * F.lit(100.0), den)


def rate_or_zero(num: str | Column, den: str | Column) -> Column:
    """100 * num / den, 0 when den is 0."""
    return F.coalesce(percent(num, den), F.lit(0.0))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r over rows where both sides are non-null (population form).

    NULL when fewer than two such rows or either side is constant on them.
    """
    xc, yc = col_of(x).cast("double"), col_of(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    sx = F.stddev_pop(F.when(both, xc))
    sy = F.stddev_pop(F.when(both, yc))
    cov = F.covar_pop(xc, yc)
    r = F.try_divide(cov, sx * sy)
    # clamp the rounding error of the division into [-1, 1]
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def type_class(dt: T.DataType) -> str:
    """'string', 'float', 'integer', 'boolean' or 'other'."""
    if isinstance(dt, T.StringType):
        return "string"
    if isinstance(dt, FLOAT_TYPES):
        return "float"
    if isinstance(dt, INTEGER_TYPES):
        return "integer"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "other"


def null_mask(c: str) -> Column:
    """1.0 where the column is NULL, else 0.0."""
    return F.col(c).isNull().cast("double")


def age_years(days_birth: str | Column = "DAYS_BIRTH") -> Column:
    """abs(day offset of birth) / 365, the client age in years."""
    return F.abs(col_of(days_birth)).cast("double") / F.lit(365.0)


def percent_label(value: str | Column, decimals: int = 2) -> Column:
    """Text such as '12.34%' for a percentage value; NULL stays NULL."""
    v = col_of(value).cast("double")
    return F.when(v.isNotNull(), F.format_string(f"%.{decimals}f%%", v))


def narrow_types(df: DataFrame) -> DataFrame:
    """double -> float and bigint -> int, to halve the memory of wide numeric tables.

    The integer cast is checked (ANSI): a value outside the int range fails
    the job instead of wrapping around.
    """
    exprs = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DoubleType):
            exprs.append(F.col(field.name).cast("float").alias(field.name))
        elif isinstance(field.dataType, T.LongType):
            exprs.append(F.col(field.name).cast("int").alias(field.name))
        else:
            exprs.append(F.col(field.name))
    return df.select(*exprs)


def convert_types(df: DataFrame, spec: dict[str, str]) -> DataFrame:
    """Cast columns by a {column: Spark type} specification; unparseable values become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in spec.items()})
