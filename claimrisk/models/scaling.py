"""Min-max scaling of named columns, as a ``pyspark.ml`` stage that can be saved with its pipeline.

Spark's ``MinMaxScaler`` maps every value of a constant feature to 0.5. This scaler uses a denominator of 1 instead, so
training values map to 0 and unseen values keep their offset from the constant.
"""

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from claimrisk.functions.sql import aggregate, with_columns, literal, quoted


class RangeScalerModel(
    Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces each input column with (value - min) / (max - min). Values outside the fitted range are not clipped."""

    minima = Param(
        Params._dummy(),
        "minima",
        "lowest training value per column",
        TypeConverters.toListFloat,
    )
    maxima = Param(
        Params._dummy(),
        "maxima",
        "highest training value per column",
        TypeConverters.toListFloat,
    )

    @keyword_only
    def __init__(self, *, inputCols=None, minima=None, maxima=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ranges = zip(
            self.getInputCols(),
            self.getOrDefault(self.minima),
            self.getOrDefault(self.maxima),
        )
        scaled = {
            name: f"({quoted(name)} - {literal(low)}) / {literal(high - low or 1)}"
            for name, low, high in ranges
        }
        return with_columns(dataset, **scaled)


class RangeScaler(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes the minimum and maximum of every input column in one pass."""

    @keyword_only
    def __init__(self, *, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> RangeScalerModel:
        columns = self.getInputCols()

        def build_agg_expr(agg_func: str) -> str:
            return (
                "array("
                + ", ".join(
                    f"coalesce({agg_func}(double({quoted(name)})), 0D)"
                    for name in columns
                )
                + ")"
            )

        stats = aggregate(
            dataset, minima=build_agg_expr("min"), maxima=build_agg_expr("max")
        ).first()
        return RangeScalerModel(
            inputCols=columns, minima=stats.minima, maxima=stats.maxima
        )
