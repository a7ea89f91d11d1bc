"""Jobs that train, evaluate, publish and apply the category classifier.

Models are Spark ML pipelines saved under ``model_dir/<version>``; a version
becomes visible to readers only when its ``_COMPLETE`` marker exists, which is
written after the save finishes, so a reader never loads a half-written model.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.config import (
    CATEGORIES,
    LEDGER_COLUMNS,
    SOURCE_CORRECTION,
    list_names,
    path_exists,
    run_dir,
    shared_dir,
    use_utc,
)
from billfold.functions.text import normalise_tokens
from billfold.operators import model as MD
from billfold.operators import review as R
from billfold.sources import feed as FD
from billfold.sources.sinks import write_table, write_topic
from billfold.sources.tables import read_table
from billfold.sources.training import read_training_csv

COMPLETE_MARKER = "_COMPLETE"


def _labelled(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    use_utc(spark)
    df = read_table(spark, tables_dir, "labelled_descriptions", ["description", "category"])
    rows, dropped = MD.labelled_rows(df, "description", "category")
    if out_dir:
        write_table(dropped.groupBy().agg(F.count(F.lit(1)).alias("rows_dropped")), f"{out_dir}/dropped_labels")
    return rows.select("description", "label")


def labelled_training_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled descriptions with labels in model order; the dropped count is reported."""
    out_dir = out_dir or run_dir(spark, "training-rows")
    return _labelled(spark, tables_dir, out_dir)


def training_set(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ledger rows with a valid category as (id, description, label) for retraining."""
    use_utc(spark)
    out_dir = out_dir or run_dir(spark, "training-set")
    ledger = read_table(spark, tables_dir, "ledger", ["id", "description", "category"])
    rows, dropped = MD.labelled_rows(ledger, "description", "category")
    write_table(dropped.groupBy().agg(F.count(F.lit(1)).alias("rows_dropped")), f"{out_dir}/dropped_labels")
    return rows.select("id", "description", "label")


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised description tokens ranked into token ids."""
    use_utc(spark)
    return MD.fit_vocabulary(read_table(spark, tables_dir, "labelled_descriptions", ["description"]))


def encode_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger descriptions as token id sequences over the fitted vocabulary."""
    vocab = fit_vocabulary(spark, tables_dir)
    ledger = read_table(spark, tables_dir, "ledger", ["id", "description"])
    return MD.encode_texts(ledger, vocab)


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled rows in shuffled folds that keep class proportions."""
    return MD.stratified_folds(_labelled(spark, tables_dir), k, seed).select("description", "label", "fold")


def approx_stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled rows in folds chosen per row from the seed and the row's content."""
    return MD.approx_stratified_folds(_labelled(spark, tables_dir), k, seed).select("description", "label", "fold")


def split_dataset(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Labelled rows split about 60/20/20 into train, validation and test."""
    return MD.split_dataset(_labelled(spark, tables_dir), seed).select("description", "label", "split")


def _held_out(spark: SparkSession, tables_dir: str, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    parts = MD.split_dataset(_labelled(spark, tables_dir), seed)
    return parts.where(F.col("split") != "test"), parts.where(F.col("split") == "test")


def train_classifier(spark: SparkSession, tables_dir: str, seed: int = 1, kind: str = "bayes") -> DataFrame:
    """Fit on the non-test split; predictions with their probability on the test split.

    ``kind`` picks the model: ``bayes`` (token counts) or ``neural`` (word
    vectors and a small network).
    """
    train, test = _held_out(spark, tables_dir, seed)
    model = MD.fit_text_model(train, kind=kind)
    return MD.scored(model, test.select("description", "label")).select(
        "description", "label", "predicted", "probability"
    )


def prediction_report(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Test rows with their actual and predicted category names."""
    train, test = _held_out(spark, tables_dir, seed)
    model = MD.fit_text_model(train)
    return MD.scored(model, test.select("description", "label")).select(
        "description",
        MD.category_name(F.col("label")).alias("actual"),
        MD.category_name(F.col("predicted")).alias("predicted"),
    )


def cross_validate_classifier(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold stratified cross-validation, vocabulary and model refit per fold."""
    results = MD.cross_validate(_labelled(spark, tables_dir), k, seed)
    return spark.createDataFrame(
        [(r["fold"], r["rows"], r["accuracy"], r["cross_entropy"]) for r in results],
        "fold INT, rows BIGINT, accuracy DOUBLE, cross_entropy DOUBLE",
    )


def predict_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger row with the top-scoring category of its description."""
    model = MD.fit_text_model(_labelled(spark, tables_dir))
    ledger = read_table(spark, tables_dir, "ledger", ["id", "description"])
    return MD.scored(model, ledger).select("id", MD.category_name(F.col("predicted")).alias("category_ml"))


def recategorise_ledger(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, version: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Replace an old model's guesses throughout the ledger; categories that a user chose stay.

    A category is a guess if it is missing, or if mail brought the record and it still equals
    what the model said then.  The model is ``version`` under ``model_dir``, or the newest
    there; without ``model_dir`` one is fit on the labelled descriptions and published under
    ``out_dir``.  The ledger with its new guesses and the version used are written to
    ``out_dir``; running again on that ledger with the same model changes no category.
    """
    use_utc(spark)
    out_dir = out_dir or run_dir(spark, "recategorise")
    if model_dir is None:
        model_dir = f"{out_dir}/models"
        version = publish_model(MD.fit_text_model(_labelled(spark, tables_dir)), model_dir)
    version = version or latest_model_version(model_dir)
    if version is None:
        raise ValueError(f"no complete model version under {model_dir}")
    ledger = read_table(spark, tables_dir, "ledger").select(*LEDGER_COLUMNS)
    rows = MD.with_new_guesses(ledger, PipelineModel.load(f"{model_dir.rstrip('/')}/{version}"))
    rows = write_table(rows, f"{out_dir}/decisions")
    write_table(rows.select(*LEDGER_COLUMNS), f"{out_dir}/ledger")
    write_table(spark.createDataFrame([(version,)], "model_version STRING"), f"{out_dir}/model_version")
    return rows.select("id", "old_category", "user_chosen", "category_ml", "category")


def publish_model(model: PipelineModel, model_dir: str) -> str:
    """Save ``model`` as a new version under ``model_dir`` and mark it complete last."""
    version = save_model(model, model_dir)
    put_in_force(model_dir, version)
    return version


def save_model(model: PipelineModel, model_dir: str) -> str:
    """Save ``model`` as a new version that no reader takes up yet."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"v{stamp}-{uuid.uuid4().hex[:8]}"
    model.save(f"{model_dir.rstrip('/')}/{version}")
    return version


def put_in_force(model_dir: str, version: str) -> None:
    """Mark a saved version complete; readers take the newest such version."""
    spark = SparkSession.getActiveSession()
    marker = f"{model_dir.rstrip('/')}/{version}/{COMPLETE_MARKER}"
    spark.createDataFrame([(version,)], "version STRING").coalesce(1).write.text(marker)


def latest_model_version(model_dir: str) -> str | None:
    """The newest complete version under ``model_dir``, or None."""
    spark = SparkSession.getActiveSession()
    base = model_dir.rstrip("/")
    done = sorted(v for v in list_names(spark, base) if path_exists(spark, f"{base}/{v}/{COMPLETE_MARKER}"))
    return done[-1] if done else None


def retrain_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Retrain on every ledger row with a valid category and publish a new version."""
    use_utc(spark)
    model_dir = model_dir or f"{shared_dir(spark).rstrip('/')}/models"
    ledger = read_table(spark, tables_dir, "ledger", ["id", "description", "category"])
    rows, dropped = MD.labelled_rows(ledger, "description", "category")
    rows = rows.select("description", "label").cache()
    try:
        used = rows.count()
        n_dropped = dropped.count()
        model = MD.fit_text_model(rows)
        version = publish_model(model, model_dir)
    finally:
        rows.unpersist()
    return spark.createDataFrame(
        [(used, n_dropped, version, CATEGORIES)],
        "rows_used BIGINT, rows_dropped BIGINT, model_version STRING, classes ARRAY<STRING>",
    )


def retrain_if_better(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Retrain with users' reviewed transactions; the new model comes into force only if it wins.

    A fifth of the reviewed rows, chosen by id and ``seed``, tests both models and trains
    neither.  The present model is the newest version under ``model_dir``; without one it is
    fit on the labelled descriptions and published first.  A candidate that is no better
    stays saved but is never taken up.
    """
    use_utc(spark)
    model_dir = model_dir or run_dir(spark, "models")
    ledger = read_table(spark, tables_dir, "ledger", ["id", "description", "category", "pipeline_source"])
    reviewed, _ = MD.labelled_rows(ledger.where(F.col("pipeline_source") == SOURCE_CORRECTION), "description", "category")
    held_out = F.pmod(MD.row_hash(seed, "id"), F.lit(5)) == 0
    labelled = _labelled(spark, tables_dir)
    in_force = latest_model_version(model_dir) or publish_model(MD.fit_text_model(labelled), model_dir)
    candidate = save_model(
        MD.fit_text_model(labelled.unionByName(reviewed.where(~held_out).select("description", "label"))), model_dir
    )
    test = reviewed.where(held_out).select("description", "label")
    now, then = (
        MD.evaluate(MD.scored(PipelineModel.load(f"{model_dir.rstrip('/')}/{version}"), test)).first()
        for version in (in_force, candidate)
    )
    better = now["rows"] > 0 and then["accuracy"] > now["accuracy"]
    if better:
        put_in_force(model_dir, candidate)
    return spark.createDataFrame(
        [(now["rows"], now["accuracy"], then["accuracy"], better, candidate if better else in_force)],
        "test_rows BIGINT, current_accuracy DOUBLE, candidate_accuracy DOUBLE, published BOOLEAN, model_version STRING",
    )


def classify_transactions(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Score records of the transactions topic and publish them classified.

    The model is fit on the labelled descriptions and published as a version;
    classified records go to the classified topic as JSON (nulls kept), one
    wake-up event per record goes to the events folder, and every row records
    the model version used.
    """
    use_utc(spark)
    out_dir = out_dir or run_dir(spark, "classify")
    model_dir = model_dir or f"{out_dir}/models"
    model = MD.fit_text_model(_labelled(spark, tables_dir))
    version = publish_model(model, model_dir)
    feed = read_table(spark, tables_dir, "transaction_feed", ["seq", "topic", "value"])
    records = FD.read_transaction_feed(feed).where(F.col("topic") == "transactions")
    classified = classify_records(PipelineModel.load(f"{model_dir}/{version}"), records, version)
    classified = write_table(classified, f"{out_dir}/classified_records")
    topic_cols = FD.CHANGE_KEYS
    write_topic(classified.withColumnRenamed("amount_text", "amount"), f"{out_dir}/classified_transactions", topic_cols)
    events = classified.select(F.col("id").alias("transaction_id"), F.col("category_ml").alias("category"))
    write_topic(events, f"{out_dir}/classification_events", ["transaction_id", "category"])
    return classified.select("seq", "id", "category_ml", "category", "model_version")


def classify_records(model: PipelineModel, records: DataFrame, version: str) -> DataFrame:
    """Add ``category_ml`` (the model's guess), the defaulted ``category`` and ``model_version``."""
    out = MD.scored(model, records).withColumn("category_ml", MD.category_name(F.col("predicted")))
    return out.select(
        *[c for c in records.columns if c not in ("category_ml", "category")],
        "category_ml",
        R.category_or_guess().alias("category"),
        F.lit(version).alias("model_version"),
    )


def score_with_supplied_model(spark: SparkSession, tables_dir: str, predict=None) -> DataFrame:
    """Score topic record descriptions with a classifier the caller supplies.

    ``predict`` maps a pandas Series of descriptions to a Series of category
    names; it runs on executors over Arrow batches.  By default it is the
    naive Bayes model fit on the labelled descriptions, exported to arrays.
    """
    from billfold.operators.supplied import ArrayNaiveBayes, score_with

    use_utc(spark)
    feed = read_table(spark, tables_dir, "transaction_feed", ["seq", "topic", "value"])
    records = FD.read_transaction_feed(feed)
    if predict is None:
        predict = ArrayNaiveBayes.from_pipeline(MD.fit_text_model(_labelled(spark, tables_dir)))
    return score_with(records, predict).select("seq", "id", "description", "category_ml")


def train_embedding_classifier(spark: SparkSession, tables_dir: str, seed: int = 1) -> DataFrame:
    """Softmax regression on precomputed 128-value text vectors; test accuracy and loss."""
    use_utc(spark)
    rows = read_table(spark, tables_dir, "description_vectors", ["vec_id", "embedding", "category_num"])
    usable = rows.withColumnRenamed("category_num", "label").where(
        (F.size("embedding") == 128) & F.col("label").between(0, MD.N_CLASSES - 1)
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    )
    parts = MD.split_dataset(usable, seed, key_cols=("vec_id",))
    data = MD.with_label_metadata(MD.vectors(parts)).cache()
    try:
        train = data.where(F.col("split") == "train")
        model, _ = MD.fit_embedding_classifier(train, data.where(F.col("split") == "validation"))
        m = MD.evaluate(MD.scored_vectors(model, data.where(F.col("split") == "test"))).first()
    finally:
        data.unpersist()
    return spark.createDataFrame(
        [(m["rows"], m["accuracy"], m["cross_entropy"])], "test_rows BIGINT, accuracy DOUBLE, cross_entropy DOUBLE"
    )


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training texts that read the same to the classifier but carry different labels."""
    rows = _labelled(spark, tables_dir).where(F.col("description").isNotNull())
    text = F.array_join(normalise_tokens(F.col("description")), " ").alias("text")
    counts = rows.groupBy(text, "label").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("text").agg(
        F.sum("n").alias("total"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max(F.struct("n", (-F.col("label")).alias("least"))).alias("top"),
    )
    return found.where(F.size("labels") > 1).select(
        "text", F.col("total").alias("n"), "labels", (-F.col("top.least")).alias("top_label"),
        (F.col("top.n") / F.col("total")).alias("top_share"),
    )


def import_training_files(spark: SparkSession, text_path: str, numeric_path: str, out_dir: str | None = None) -> DataFrame:
    """One training set from CSV files with category names and files with category numbers.

    Rows without a valid label are left out; their number per set is written to
    ``dropped_labels`` under ``out_dir``.
    """
    sets = [("text", text_path, False), ("numeric", numeric_path, True)]
    kept, dropped = [], []
    for source, path, numeric in sets:
        rows, bad = MD.labelled_rows(read_training_csv(spark, path, numeric), "description", "category")
        kept.append(rows.select(F.lit(source).alias("source"), "description", "label"))
        dropped.append(bad.groupBy().agg(F.count(F.lit(1)).alias("rows_dropped")).withColumn("source", F.lit(source)))
    write_table(dropped[0].unionByName(dropped[1]), f"{out_dir or run_dir(spark, 'training-files')}/dropped_labels")
    return kept[0].unionByName(kept[1])
