"""Category classifier: training rows, vocabulary, folds, splits, fitting, scoring.

Labels follow the fixed model order of :data:`billfold.config.CATEGORIES`, never
a frequency-fitted index, so a training set lacking some classes still yields a
nine-class model.  The text model is a Spark ML pipeline: description
normalisation (the same rule as the vocabulary) -> token counts -> multinomial
naive Bayes.  Fitting is one distributed aggregation pass, so refitting per
cross-validation fold stays cheap; the pipeline saves and loads as a unit.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, MultilayerPerceptronClassifier, NaiveBayes
from pyspark.ml.feature import CountVectorizer, SQLTransformer, Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.config import CATEGORIES, SOURCE_EMAIL, shared_dir
from billfold.functions.text import _ASCII_PUNCTUATION, normalise_tokens

N_CLASSES = len(CATEGORIES)

# Smallest probability used inside a logarithm, so a zero never gives infinity.
MIN_PROBABILITY = 1e-15


def label_of(category: Column) -> Column:
    """Index of an exact category name in model order; null for anything else."""
    pos = F.array_position(F.array(*[F.lit(c) for c in CATEGORIES]), category)
    return F.when(pos > 0, (pos - 1).cast("int"))


def category_name(label: Column) -> Column:
    """Category name of a model index."""
    return F.get(F.array(*[F.lit(c) for c in CATEGORIES]), label.cast("int"))


def with_label_metadata(df: DataFrame, col: str = "label") -> DataFrame:
    """Declare ``col`` a nominal attribute with all nine classes, in model order."""
    meta = {"ml_attr": {"type": "nominal", "name": col, "vals": CATEGORIES}}
    return df.withColumn(col, F.col(col).cast("double").alias(col, metadata=meta))


def labelled_rows(df: DataFrame, text_col: str, category_col: str) -> tuple[DataFrame, DataFrame]:
    """``(rows, dropped)``: rows with a valid category labelled in model order,
    and the rows whose category is null, empty, unknown or differently cased."""
    tagged = df.withColumn("label", label_of(F.col(category_col)))
    return tagged.where(F.col("label").isNotNull()), tagged.where(F.col("label").isNull())


def with_global_index(
    df: DataFrame, order: list[Column], name: str = "row_index", total: str | None = None
) -> DataFrame:
    """Add the 0-based position of each row in the total order ``order``.

    The rows are range-partitioned and sorted across the cluster; each task
    numbers its own rows, and per-partition offsets (one small row per
    partition) turn those into global positions.  No task ever holds more than
    its range partition.  With ``total`` the row count is added as that column.

    Range bounds come from sampling, so the numbered rows are checkpointed to
    the shared checkpoint folder once; the offsets and the rows are then read
    from the same files and always agree.
    """
    shared_dir(df.sparkSession)
    # Rows equal in the order columns are interchangeable; a random last key lets ranges split them.
    order = [*order, F.col("_tie")]
    sorted_df = df.withColumn("_tie", F.rand(seed=5)).repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_df.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.sum("_n").over(everything).alias("_total"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, F.col("_off") + local)
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop("_pid", "_mid", "_off", "_total", "_tie")


def row_hash(seed: int, *cols: str) -> Column:
    """A seeded 64-bit hash of row content, used to shuffle deterministically."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def stratified_folds(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Shuffled folds that keep class proportions: per label, sizes differ by at most one.

    Rows are put in a seeded pseudo-random order within their label; a row's
    fold is its position within the label modulo ``k``.  Positions come from a
    distributed sort, so a label holding most rows is still split across tasks.
    """
    h = row_hash(seed, "description", "label")
    indexed = with_global_index(rows.withColumn("_h", h), [F.col("label"), F.col("_h"), F.col("description")], "_i")
    starts = indexed.groupBy("label").agg(F.min("_i").alias("_start"))
    joined = indexed.join(F.broadcast(starts), "label")
    return joined.withColumn("fold", ((F.col("_i") - F.col("_start")) % k).cast("int")).drop("_h", "_i", "_start")


def approx_stratified_folds(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Folds chosen from the seed and the row's content, without ordering any class.

    Identical rows are counted and dealt out in turn from a fold that their content
    picks, so a frequent description fills no fold; class balance holds approximately.
    """
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    dealt = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    fold = F.pmod(F.pmod(row_hash(seed, "description", "label"), F.lit(k)) + F.col("_copy"), F.lit(k)).cast("int")
    return dealt.withColumn("fold", fold).drop("_n", "_copy")


def split_dataset(rows: DataFrame, seed: int = 1, key_cols: tuple[str, ...] = ("description", "label"),
                  shares: tuple[float, float] = (0.6, 0.8)) -> DataFrame:
    """Unstratified train / validation / test split of about 60, 20 and 20 percent.

    Rows are put in a seeded pseudo-random order by a hash of ``key_cols``; the
    first 60% of positions train, the next 20% validate, the rest test.
    Identical rows are interchangeable, so the split is the same for the same
    input and seed however the input is partitioned.
    """
    h = row_hash(seed, *key_cols)
    order = [F.col("_h"), *[F.col(c) for c in key_cols]]
    indexed = with_global_index(rows.withColumn("_h", h), order, "_i", total="_n")
    pos = F.col("_i") / F.col("_n")
    split = F.when(pos < shares[0], "train").when(pos < shares[1], "validation").otherwise("test")
    return indexed.withColumn("split", split).drop("_h", "_i", "_n")


def token_counts(texts: DataFrame, text_col: str = "description") -> DataFrame:
    """Occurrences of each normalised token over all non-null texts."""
    tokens = texts.where(F.col(text_col).isNotNull()).select(F.explode(normalise_tokens(F.col(text_col))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def fit_vocabulary(texts: DataFrame, text_col: str = "description") -> DataFrame:
    """Token ids by falling count, ties by token; ids 0 and 1 are reserved."""
    counts = token_counts(texts, text_col)
    indexed = with_global_index(counts, [F.col("count").desc(), F.col("token")], "_i")
    return indexed.select("token", (F.col("_i") + 2).cast("int").alias("token_id"), "count")


def encode_texts(rows: DataFrame, vocabulary: DataFrame, id_col: str = "id", text_col: str = "description") -> DataFrame:
    """Token id sequences in text order; 1 marks a token outside the vocabulary."""
    pos = rows.select(id_col, F.posexplode_outer(normalise_tokens(F.col(text_col))).alias("pos", "token"))
    ids = pos.join(vocabulary.select("token", "token_id"), "token", "left")
    item = F.struct("pos", F.coalesce("token_id", F.lit(1)).alias("token_id"))
    grouped = ids.groupBy(id_col).agg(F.sort_array(F.collect_list(F.when(F.col("pos").isNotNull(), item))).alias("_t"))
    return grouped.select(id_col, F.transform("_t", lambda t: t["token_id"]).alias("token_ids"))


def _tokenizer_statement(text_col: str) -> str:
    # Same normalisation as functions.text.normalise_tokens, written in SQL so
    # that it is saved with the pipeline.
    punct = _ASCII_PUNCTUATION.replace("\\", "\\\\").replace("'", "\\'")
    return (
        "SELECT *, filter(split(regexp_replace(lower(coalesce({c}, '')), '{p}', ''), '(?U)\\\\s+'), "
        "t -> t != '') AS tokens FROM __THIS__"
    ).format(c=text_col, p=punct)


def text_pipeline(text_col: str = "description", smoothing: float = 1.0, *, vocabulary_size: int) -> Pipeline:
    """Description -> normalised tokens -> counts -> nine-class naive Bayes.

    ``vocabulary_size`` is the number of distinct tokens to keep.
    """
    return Pipeline(stages=[
        SQLTransformer(statement=_tokenizer_statement(text_col)),
        CountVectorizer(inputCol="tokens", outputCol="features", minDF=1.0, vocabSize=vocabulary_size),
        NaiveBayes(featuresCol="features", labelCol="label", weightCol="weight", modelType="multinomial",
                   smoothing=smoothing),
    ])


def neural_pipeline(
    text_col: str = "description", seed: int = 42, max_iter: int = 200, partitions: int = 1
) -> Pipeline:
    """Description -> normalised tokens -> 64-value averaged word vectors -> 64-32-9 network.

    The word vectors are learnt from the training descriptions (Word2Vec); the
    network is a multilayer perceptron with one hidden layer of 32 units and a
    softmax over the nine categories.
    """
    return Pipeline(stages=[
        SQLTransformer(statement=_tokenizer_statement(text_col)),
        Word2Vec(inputCol="tokens", outputCol="features", vectorSize=64, minCount=1, seed=seed,
                 numPartitions=partitions),
        MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=[64, 32, N_CLASSES],
                                       seed=seed, maxIter=max_iter),
    ])


def fit_text_model(
    rows: DataFrame, text_col: str = "description", kind: str = "bayes", most_rows: int = 20_000_000
) -> PipelineModel:
    """Fit the text pipeline on labelled rows (label in model order).

    ``kind`` is ``bayes`` (token counts, naive Bayes; the default) or
    ``neural`` (word vectors, multilayer perceptron).  Every token of the training
    rows is in the vocabulary, which the driver holds; ``most_rows`` bounds it: of
    more labelled rows, a random share of about that many is learnt from.
    """
    count = rows.count()
    rows = rows.where(F.rand(seed=11) < most_rows / max(count, 1))
    if kind == "bayes":
        pipeline = text_pipeline(text_col, vocabulary_size=max(1, token_counts(rows, text_col).count()))
    else:
        pipeline = neural_pipeline(text_col, partitions=1 + min(count, most_rows) // 100_000)
    # Classes are numbered as they occur, so each one occurs: as an empty text of next to no weight.
    every_class = rows.sparkSession.range(N_CLASSES).select(
        F.lit("").alias(text_col), F.col("id").cast("int").alias("label"), F.lit(1e-9).alias("weight")
    )
    rows = rows.select(text_col, "label", F.lit(1.0).alias("weight"))
    return pipeline.fit(with_label_metadata(rows.unionByName(every_class) if kind == "bayes" else rows))


def scored(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``predicted`` (0-8), ``probability`` of it and the class ``probs`` array."""
    out = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    return out.select(
        *df.columns,
        F.col("prediction").cast("int").alias("predicted"),
        F.array_max(probs).alias("probability"),
        probs.alias("probs"),
    )


def with_new_guesses(ledger: DataFrame, model: PipelineModel) -> DataFrame:
    """The ledger with ``category_ml`` from ``model`` and every category that no user chose set to it.

    ``old_category`` keeps the stored category, ``user_chosen`` says whether it stays.  A null
    description is scored as empty text.
    """
    old = F.col("category")
    guessed = (F.col("pipeline_source") == SOURCE_EMAIL) & (old == F.col("category_ml"))
    chosen = F.coalesce(old != "", F.lit(False)) & ~F.coalesce(guessed, F.lit(False))
    rows = ledger.withColumns({"old_category": old, "user_chosen": chosen, "_stored": F.col("description")})
    out = scored(model, rows.withColumn("description", F.coalesce("description", F.lit(""))))
    guess = category_name(F.col("predicted"))
    return out.select(
        *[c for c in ledger.columns if c not in ("description", "category_ml", "category")],
        F.col("_stored").alias("description"), "old_category", "user_chosen", guess.alias("category_ml"),
        F.when(F.col("user_chosen"), F.col("old_category")).otherwise(guess).alias("category"),
    )


def evaluate(scored_df: DataFrame) -> DataFrame:
    """Rows, accuracy and mean cross-entropy of scored labelled rows."""
    p_true = F.get(F.col("probs"), F.col("label").cast("int"))
    return scored_df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
        F.avg(-F.log(F.greatest(p_true, F.lit(MIN_PROBABILITY)))).alias("cross_entropy"),
    )


def cross_validate(rows: DataFrame, k: int = 5, seed: int = 42, parallelism: int | None = None) -> list[dict]:
    """Refit vocabulary and model on each training fold; score the held-out fold.

    Returns one dict per fold plus a summary with ``fold=None`` whose accuracy
    and cross-entropy are the unweighted means of the folds.  Folds are fitted
    concurrently (``parallelism`` driver threads, default ``k``), each
    submitting its own Spark jobs, as ``CrossValidator(parallelism=...)`` does.
    """
    folded = stratified_folds(rows, k, seed)

    def run(f: int) -> dict:
        model = fit_text_model(folded.where(F.col("fold") != f))
        m = evaluate(scored(model, folded.where(F.col("fold") == f))).first()
        return {"fold": f, "rows": m["rows"], "accuracy": m["accuracy"], "cross_entropy": m["cross_entropy"]}

    with ThreadPoolExecutor(max_workers=parallelism or k) as pool:
        results = list(pool.map(run, range(k)))
    total = sum(r["rows"] for r in results)
    results.append({
        "fold": None,
        "rows": total,
        "accuracy": sum(r["accuracy"] for r in results) / k,
        "cross_entropy": sum(r["cross_entropy"] for r in results) / k,
    })
    return results


def fit_embedding_classifier(train: DataFrame, validation: DataFrame, reg_params=(0.001, 0.05, 1.0), max_iter: int = 60):
    """Softmax regression on vectors; validation picks the regularisation.

    Returns ``(model, validation_cross_entropy)`` of the best setting.
    """
    best = None
    for reg in reg_params:
        lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                                regParam=reg, maxIter=max_iter)
        model = lr.fit(train)
        m = evaluate(scored_vectors(model, validation)).first()
        loss = m["cross_entropy"] if m["cross_entropy"] is not None else math.inf
        if best is None or loss < best[1]:
            best = (model, loss)
    return best


def vectors(df: DataFrame, col: str = "embedding") -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col(col)))


def scored_vectors(model, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    probs = vector_to_array(F.col("probability"))
    return out.select(
        *df.columns,
        F.col("prediction").cast("int").alias("predicted"),
        F.array_max(probs).alias("probability"),
        probs.alias("probs"),
    )
