"""The first-tokens split as a reusable, saveable ``pyspark.ml`` stage."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tabulon.functions.tokens import first_tokens


def _check_max_words(value) -> int:
    words = TypeConverters.toInt(value)
    if words < 0:
        raise ValueError(f"maxWords must be at least 0, got {words}")
    return words


class FirstTokens(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Keep the first ``maxWords`` white-space tokens of a text column.

    The split is a native Spark expression (see
    :func:`tabulon.functions.tokens.first_tokens`), so the stage adds no
    Python work per row.  ``maxWords`` is required and must be at least 0.
    The stage saves and loads with its settings and works inside a Pipeline.
    """

    maxWords = Param(
        Params._dummy(),
        "maxWords",
        "number of leading tokens to keep (at least 0)",
        typeConverter=TypeConverters.toInt,
    )

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, maxWords: int | None = None):
        super().__init__()
        self.setParams(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, inputCol: str | None = None, outputCol: str | None = None, maxWords: int | None = None):
        kwargs = dict(self._input_kwargs)
        if kwargs.get("maxWords") is not None:
            kwargs["maxWords"] = _check_max_words(kwargs["maxWords"])
        return self._set(**kwargs)

    def setInputCol(self, value: str) -> FirstTokens:
        return self._set(inputCol=value)

    def setOutputCol(self, value: str) -> FirstTokens:
        return self._set(outputCol=value)

    def setMaxWords(self, value: int) -> FirstTokens:
        return self._set(maxWords=_check_max_words(value))

    def getMaxWords(self) -> int:
        return self.getOrDefault(self.maxWords)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if not self.isDefined(self.maxWords):
            raise ValueError("maxWords must be set")
        words = _check_max_words(self.getMaxWords())
        return dataset.withColumn(self.getOutputCol(), first_tokens(self.getInputCol(), words))
