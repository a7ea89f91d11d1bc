"""Labelled training files: descriptions with a category name or number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.config import CATEGORIES


def read_training_csv(spark: SparkSession, path: str, numeric_labels: bool = False) -> DataFrame:
    """Read a headed CSV of ``description`` and ``category`` (names) or ``category_num``.

    Returns ``description, category``: numeric labels 0-8 are mapped to names in
    model order, anything else becomes null so the labelling step drops and
    counts it.  The schema is given, never inferred.  As CSV stores no
    difference between an empty field and a missing one, both read as null.
    """
    options = {"header": True, "multiLine": True, "escape": '"', "lineSep": "\n"}
    if numeric_labels:
        df = spark.read.csv(path, schema="description STRING, category_num STRING", **options)
        num = F.col("category_num").try_cast("int")
        names = F.array(*[F.lit(c) for c in CATEGORIES])
        category = F.when(num.between(0, len(CATEGORIES) - 1), F.get(names, num))
        return df.select(F.nullif("description", F.lit("")).alias("description"), category.alias("category"))
    df = spark.read.csv(path, schema="description STRING, category STRING", **options)
    return df.select(F.nullif("description", F.lit("")).alias("description"), "category")
