"""Scoring with a classifier the caller supplies, on Arrow batches.

The caller gives a function from a pandas Series of descriptions to a Series of
category names.  Spark partitions the records and streams them to the function
in Arrow batches; nothing is collected.  :class:`ArrayNaiveBayes` is such a
function built from a fitted text pipeline: its vocabulary and class weights as
NumPy arrays, which travel to executors with the function.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from billfold.config import CATEGORIES

_PUNCT = re.compile(r"[!\"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]")


def tokens(text: str | None) -> list[str]:
    """Lower-case, delete ASCII punctuation, split on white space."""
    return _PUNCT.sub("", (text or "").lower()).split()


class ArrayNaiveBayes:
    """Multinomial naive Bayes scoring from exported arrays."""

    def __init__(self, vocabulary: list[str], log_prior: np.ndarray, log_likelihood: np.ndarray):
        self.index = {t: i for i, t in enumerate(vocabulary)}
        self.log_prior = np.asarray(log_prior, dtype=float)
        self.log_likelihood = np.asarray(log_likelihood, dtype=float)

    @classmethod
    def from_pipeline(cls, model: PipelineModel) -> "ArrayNaiveBayes":
        vectorizer, bayes = model.stages[1], model.stages[2]
        return cls(list(vectorizer.vocabulary), bayes.pi.toArray(), bayes.theta.toArray())

    def __call__(self, texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            score = self.log_prior.copy()
            for tok in tokens(text):
                j = self.index.get(tok)
                if j is not None:
                    score += self.log_likelihood[:, j]
            out.append(CATEGORIES[int(np.argmax(score))])
        return pd.Series(out, dtype=object)


def score_with(records: DataFrame, predict: Callable[[pd.Series], pd.Series], text_col: str = "description") -> DataFrame:
    """Add ``category_ml`` from the supplied ``predict`` function."""

    @pandas_udf("string")
    def guess(texts: pd.Series) -> pd.Series:
        return predict(texts.fillna(""))

    return records.withColumn("category_ml", guess(F.col(text_col)))
