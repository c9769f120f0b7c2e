from riskframe.functions.exprs import (
    age_years,
    convert_types,
    narrow_types,
    percent_label,
    numeric_columns,
    pearson,
    percent,
    rate_or_zero,
    safe_div,
    string_columns,
    type_class,
)
from riskframe.functions.tails import chi2_upper_tail, f_upper_tail

__all__ = [
    "age_years",
    "convert_types",
    "narrow_types",
    "percent_label",
    "chi2_upper_tail",
    "f_upper_tail",
    "numeric_columns",
    "pearson",
    "percent",
    "rate_or_zero",
    "safe_div",
    "string_columns",
    "type_class",
]
