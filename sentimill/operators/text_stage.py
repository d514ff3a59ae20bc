"""A pipeline stage that turns raw review text into the classifier's terms.

With it in front, the fitted model is one unit from text to probability.  It can
be saved, loaded by another job and applied to any table with a text column,
and the caller needn't know how texts were prepared when the model was fitted.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from sentimill.functions.text import default_stopwords, remove_stopwords, tokenize
from sentimill.operators.classify import text_pipeline
from sentimill.operators.features import classifier_terms
from sentimill.operators.normalize import add_stems


class ReviewTerms(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Lower-cased tokens without stop words, stemmed, as the classifier hashes them.  Null text counts as empty.

    The stop words are saved with the stage, so that a later change of the default list
    doesn't change what a saved model sees.
    """

    stopWords = Param(Params._dummy(), "stopWords", "words to leave out", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCol: str = "text", outputCol: str = "terms", stopWords: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCol="text", outputCol="terms")
        given = {name: value for name, value in self._input_kwargs.items() if value is not None}
        self._set(**{"stopWords": list(default_stopwords()), **given})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        filtered = remove_stopwords(tokenize(self.getInputCol()), self.getOrDefault(self.stopWords))
        stemmed = add_stems(dataset.withColumn("_filtered", filtered), "_filtered", "_stems")
        return stemmed.withColumn(self.getOutputCol(), classifier_terms("_stems")).drop("_filtered", "_stems")


def from_text(model: PipelineModel, text_col: str = "text") -> PipelineModel:
    """``model``, which starts from ``terms``, with the preparation of raw text in front."""
    return PipelineModel([ReviewTerms(inputCol=text_col, outputCol="terms"), *model.stages])


def fit_text_pipeline(reviews: DataFrame, text_col: str = "text", **params) -> PipelineModel:
    """Fit everything from raw text to the regression on ``reviews`` with a ``label`` (double).

    ``params`` are those of ``text_pipeline``.  Each iteration of the fit reads the
    features, so a job that has them persisted fits on those and uses ``from_text``.
    """
    return Pipeline(stages=[ReviewTerms(inputCol=text_col, outputCol="terms"), *text_pipeline(**params).getStages()]).fit(reviews)
