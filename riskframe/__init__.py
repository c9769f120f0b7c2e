"""riskframe: credit-scoring and product-data analytics as Spark jobs.

Every operator is a function from DataFrame to DataFrame (or a fit/transform
pair) built from Spark SQL expressions, so Catalyst plans and Spark executes
the whole chain: profiling, segment rates, roll-ups of one-to-many history
tables, feature engineering, encoding, imputation and cross-validated
least-squares regression.
"""

from riskframe.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
