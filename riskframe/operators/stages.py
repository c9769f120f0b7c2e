"""Text codes, gap fills and least squares as stages of a ``pyspark.ml`` pipeline.

A fitted pipeline can be written to a folder and read back by another
application, which then treats new rows exactly like the training rows::

    fitted = Pipeline(stages=[TextEncoder(), GapFiller(), LeastSquares("TARGET", ["SK_ID_CURR"])]).fit(train)
    fitted.write().overwrite().save(path)
    scores = PipelineModel.load(path).transform(new_rows)

What a fit learns has the size of the columns and their categories, so it is
kept with the stage's settings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.exprs import numeric_columns, string_columns
from riskframe.operators import features, regression


class _Stage(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """An unfitted stage, which works on all columns of its type but the ``excluded`` ones."""

    excluded = Param(Params._dummy(), "excluded", "columns to leave alone", TypeConverters.toListString)

    def __init__(self, excluded: Sequence[str] = ()):
        super().__init__()
        self._set(excluded=list(excluded))


class _FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted stage; ``learned`` is what the fit found, as values that JSON can hold."""

    learned = Param(Params._dummy(), "learned", "values found by the fit", TypeConverters.identity)

    def __init__(self, learned: dict | None = None):
        super().__init__()
        if learned is not None:
            self._set(learned=learned)


class TextEncoder(_Stage):
    """0/1 codes for text columns of up to two values (NULL counts as one), 0/1 indicators per value for the others."""

    def _fit(self, dataset: DataFrame) -> TextEncoderModel:
        columns = string_columns(dataset, exclude=self.getOrDefault("excluded"))
        summary = features.value_summary(dataset, columns) if columns else {}
        binary, multi = features.split_text_columns(summary)
        codes = features.fit_binary_codes(dataset, binary, summary)
        vocabulary = features.fit_one_hot(dataset, dataset, multi)
        return TextEncoderModel({"codes": {c: list(v) for c, v in codes.codes.items()}, "dropped": multi,
                                 "pairs": [list(pair) for pair in vocabulary.pairs], "taken": list(vocabulary.taken)})


class TextEncoderModel(_FittedStage):
    """Encodes as learned. A new value fails in a column with codes and gives 0 in all indicators of another one."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        learned = self.getOrDefault("learned")
        if learned["codes"]:
            dataset = features.BinaryCodes({c: tuple(v) for c, v in learned["codes"].items()}).transform(dataset)
        vocabulary = features.OneHotVocabulary(tuple((c, v) for c, v in learned["pairs"]), tuple(learned["taken"]))
        return vocabulary.transform_wide(dataset, drop_source=False).drop(*learned["dropped"])


class GapFiller(_Stage):
    """Fills gaps in numeric columns with the ``rule`` of the training rows: their exact median, or their mean."""

    rule = Param(Params._dummy(), "rule", "median or mean", TypeConverters.toString)

    def __init__(self, excluded: Sequence[str] = (), rule: str = "median"):
        super().__init__(excluded)
        if rule not in ("median", "mean"):
            raise ValueError(f"unknown fill rule {rule}")
        self._set(rule=rule)

    def _fit(self, dataset: DataFrame) -> GapFillerModel:
        columns = numeric_columns(dataset, exclude=self.getOrDefault("excluded"))
        fit = features.fit_medians if self.getOrDefault("rule") == "median" else features.fit_means
        return GapFillerModel(fit(dataset, columns) if columns else {})


class GapFillerModel(_FittedStage):
    """Fills gaps as learned, and makes the columns doubles. A column without training values keeps its gaps."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double"))
                                    for c, v in self.getOrDefault("learned").items()})


class LeastSquares(_Stage):
    """Least squares of ``target`` on all other numeric columns, whose gaps must be filled.

    Columns without any value or without variance take no part.
    """

    target = Param(Params._dummy(), "target", "column to predict", TypeConverters.toString)

    def __init__(self, target: str = "label", excluded: Sequence[str] = ()):
        super().__init__(excluded)
        self._set(target=target)

    def _fit(self, dataset: DataFrame) -> LeastSquaresModel:
        target = self.getOrDefault("target")
        columns = numeric_columns(dataset, exclude=[target, *self.getOrDefault("excluded")])
        intercept, *slopes = (float(b) for b in regression.fit_ols(dataset, columns, target))
        return LeastSquaresModel({"intercept": intercept, "slopes": dict(zip(columns, slopes, strict=True))})


class LeastSquaresModel(_FittedStage):
    """Adds the predicted value as column ``score``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        learned = self.getOrDefault("learned")
        slopes = learned["slopes"]
        return dataset.withColumn("score", regression.predict_expression(
            list(slopes), [learned["intercept"], *slopes.values()]))
