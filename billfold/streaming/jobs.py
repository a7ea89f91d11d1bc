"""The four streaming jobs.

* :func:`ingest_mail_stream` -- extract transactions from arriving mail.
* :func:`classify_stream` -- score the transactions topic, reloading the newest
  published model version between micro-batches.
* :func:`ledger_stream` -- apply classified records to the ledger, dropping
  replays and asking for one review per new email transaction.
* :func:`feedback_stream` -- turn form submissions into manual records and
  category corrections.

Each job takes a ``work_dir`` holding its checkpoint and outputs; running it
again with the same ``work_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.config import DEFAULT_AS_OF, DEFAULT_LABELS, LEDGER_COLUMNS, list_names, path_exists, use_utc
from billfold.operators import mailbox as MB
from billfold.operators import merge
from billfold.operators import messages as M
from billfold.operators import review as R
from billfold.sources import feed as FD
from billfold.sources.sinks import record_json
from billfold.streaming import batch_path, file_stream, run_until_drained

TRANSACTION_COLUMNS = [
    "id", "mailbox_id", "message_id", "transaction_type", "amount", "transaction_date", "description",
    "updated_at", "pipeline_source",
]


def _batches(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame | None:
    """Everything a stream wrote under ``base`` (one folder per batch id), or None."""
    if not any(n.startswith("batch_id=") for n in list_names(spark, base)):
        return None
    return spark.read.format(fmt).load(base)


# ---------------------------------------------------------------- ingestion


def ingest_mail_stream(
    spark: SparkSession,
    messages_path: str,
    work_dir: str,
    as_of: str = DEFAULT_AS_OF,
    labels: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Extract transactions from mail as it arrives; return the records written so far.

    Each micro-batch keeps copies carrying all ``labels``, decodes and extracts
    them, writes the records as JSON lines to ``work_dir/transactions`` and the
    rejected messages to ``work_dir/quarantine``.  The checkpoint replaces the
    cursor: every arriving message is processed once it arrives, however late.

    A later copy of a message may change or end the record written for it, or bring the
    labels that were missing.  The record that then holds is written to the topic, and the
    one it replaces to ``work_dir/withdrawals``: the distinct records of the topic without
    the withdrawn ones are always those returned.
    """
    use_utc(spark)
    labels = DEFAULT_LABELS if labels is None else labels
    as_of_col = F.lit(as_of).cast("timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        flag = F.max(MB.has_labels(F.col("label_ids"), labels, "all"))
        found = M.outcomes_of(M.winning_copies(batch, {"labelled": flag}), keep_raw=True).cache()
        outcomes = found.where("labelled")
        try:
            # A copy without the labels, or one that gives no record, may still turn out to be
            # the newest of its message, so every message leaves its outcome.
            keyed = found.select(*M.MESSAGE_KEY, "labelled", "internal_date", "raw", "is_transaction").join(
                M.transaction_rows(found, as_of_col), M.MESSAGE_KEY, "left"
            )
            keyed.write.mode("overwrite").parquet(batch_path(f"{work_dir}/extracted", batch_id))
            # What holds now for the messages of this batch, against what held before it.
            touched = found.select(*M.MESSAGE_KEY)
            written = _batches(spark, f"{work_dir}/extracted").join(touched, M.MESSAGE_KEY, "left_semi")
            now = _holding(written.where(F.col("batch_id") <= batch_id))
            before = _holding(written.where(F.col("batch_id") < batch_id))
            for rows, topic in ((now.exceptAll(before), "transactions"), (before.exceptAll(now), "withdrawals")):
                rows.select(record_json(rows, TRANSACTION_COLUMNS).alias("value")).write.mode("overwrite").text(
                    batch_path(f"{work_dir}/{topic}", batch_id)
                )
            outcomes.where(F.col("reject_reason").isNotNull()).select(
                *M.MESSAGE_KEY, F.col("reject_reason").alias("reason")
            ).write.mode("overwrite").parquet(batch_path(f"{work_dir}/quarantine", batch_id))
        finally:
            found.unpersist()

    stream = file_stream(spark, messages_path, max_files_per_trigger)
    run_until_drained(stream, handle, f"{work_dir}/checkpoint", "ingest_mail")
    return ingested_records(spark, work_dir)


def ingested_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """Distinct records written by the ingest stream, one per message.

    A message whose copies arrived in different micro-batches takes the outcome of
    its copy with the greatest internal_date, then raw, and counts as labelled if any
    copy is, as in a batch run.
    """
    written = _batches(spark, f"{work_dir}/extracted")
    if written is None:
        return spark.createDataFrame([], ", ".join(f"{c} STRING" for c in TRANSACTION_COLUMNS))
    return _holding(written)


def _holding(written: DataFrame) -> DataFrame:
    """The record that holds for each message among the outcomes written for its copies."""
    best = F.max_by(F.struct("is_transaction", *TRANSACTION_COLUMNS), F.struct("internal_date", "raw")).alias("_r")
    latest = written.groupBy(*M.MESSAGE_KEY).agg(best, F.max("labelled").alias("_labelled"))
    return latest.where("_labelled and _r.is_transaction").select(
        *[F.col(f"_r.{c}").alias(c) for c in TRANSACTION_COLUMNS]
    )


# ---------------------------------------------------------------- classification


def classify_stream(
    spark: SparkSession,
    feed_path: str,
    model_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Score the transactions topic; each micro-batch uses the newest complete model.

    A model published while the stream runs is picked up at the next
    micro-batch without a restart; every scored row records its version.
    """
    from billfold.plans.model import classify_records, latest_model_version

    use_utc(spark)
    loaded: dict[str, PipelineModel] = {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = latest_model_version(model_dir)
        if version is None:
            raise RuntimeError(f"no complete model version under {model_dir}")
        if version not in loaded:
            loaded.clear()
            loaded[version] = PipelineModel.load(f"{model_dir.rstrip('/')}/{version}")
        records = FD.read_transaction_feed(batch).where(F.col("topic") == "transactions")
        classified = classify_records(loaded[version], records, version)
        classified.write.mode("overwrite").parquet(batch_path(f"{work_dir}/classified", batch_id))
        events = classified.select(F.col("id").alias("transaction_id"), F.col("category_ml").alias("category"))
        events.select(record_json(events, ["transaction_id", "category"]).alias("value")).write.mode(
            "overwrite"
        ).text(batch_path(f"{work_dir}/events", batch_id))

    stream = file_stream(spark, feed_path, max_files_per_trigger)
    run_until_drained(stream, handle, f"{work_dir}/checkpoint", "classify")
    done = _batches(spark, f"{work_dir}/classified")
    if done is None:
        return spark.createDataFrame([], "seq BIGINT, id STRING, category_ml STRING, category STRING, model_version STRING")
    return done.select("seq", "id", "category_ml", "category", "model_version")


# ---------------------------------------------------------------- ledger


def ledger_stream(
    spark: SparkSession,
    feed_path: str,
    ledger: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drain classified records into the ledger; return the ledger after the last batch.

    Batch N writes its changes to ``changes/batch_id=N``, overwriting on a retry, and looks at
    no other batch.  When everything available is in, the changes are applied to the stored
    ledger in the order of ``seq``, whatever the order in which they arrived, and a review is
    requested for every email record that this inserts and that has no request yet.  A run
    that breaks off before asks at its next start.
    """
    use_utc(spark)
    ledger = ledger.select(*LEDGER_COLUMNS)
    changes_dir = f"{work_dir}/changes"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = FD.with_conformed(FD.read_transaction_feed(batch).where(F.col("topic") == "classified_transactions"))
        rows.where(F.col("reject_reason").isNotNull()).select("seq", "id", "reject_reason").write.mode(
            "overwrite"
        ).parquet(batch_path(f"{work_dir}/quarantine", batch_id))
        changes = rows.where(F.col("reject_reason").isNull()).drop("reject_reason", "amount_text", "topic")
        changes.write.mode("overwrite").parquet(batch_path(changes_dir, batch_id))

    stream = file_stream(spark, feed_path, max_files_per_trigger)
    run_until_drained(stream, handle, f"{work_dir}/checkpoint", "ledger")
    changes = _batches(spark, changes_dir)
    if changes is not None:
        requests = R.review_requests(merge.classify_changes(ledger, changes, merge.mode_by_source()))
        asked = review_outbox(spark, work_dir)
        if asked is not None:
            requests = requests.join(asked.select("record_id"), "record_id", "left_anti").select(*requests.columns)
        requests.write.mode("append").parquet(f"{work_dir}/outbox")
    return current_ledger(spark, ledger, work_dir)


def current_ledger(spark: SparkSession, ledger: DataFrame, work_dir: str) -> DataFrame:
    """The stored ledger with the changes of every batch applied in the order of ``seq``."""
    changes = _batches(spark, f"{work_dir}/changes")
    if changes is None:
        return ledger.select(*LEDGER_COLUMNS)
    return merge.merge_changes(ledger.select(*LEDGER_COLUMNS), changes, merge.mode_by_source())


def review_outbox(spark: SparkSession, work_dir: str) -> DataFrame | None:
    """Every review request the ledger stream has written."""
    outbox = f"{work_dir}/outbox"
    return spark.read.parquet(outbox) if path_exists(spark, f"{outbox}/_SUCCESS") else None


# ---------------------------------------------------------------- feedback


def feedback_stream(
    spark: SparkSession,
    responses_path: str,
    questions: DataFrame,
    forms: DataFrame,
    work_dir: str,
    as_of: str = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Turn arriving form responses into manual records and category corrections.

    Manual-entry responses become transaction records on the topic; responses to
    review forms become correction candidates.  The final view takes, over all
    batches, each form's latest response and each record's winning correction,
    so the result does not depend on batch boundaries or restarts.
    """
    use_utc(spark)
    qmap = R.question_map_of(questions)
    as_of_col = F.lit(as_of).cast("timestamp")

    def handle(batch: DataFrame, batch_id: int) -> None:
        manual = R.manual_transactions(batch, qmap, as_of_col)
        manual.write.mode("overwrite").parquet(batch_path(f"{work_dir}/manual", batch_id))
        complete = manual.where("complete").select(
            "id", F.lit(None).cast("string").alias("message_id"), "transaction_type", "amount", "transaction_date",
            "category", "description", "updated_at", "pipeline_source",
        )
        complete.select(record_json(complete, complete.columns).alias("value")).write.mode("overwrite").text(
            batch_path(f"{work_dir}/transactions", batch_id)
        )
        batch.select("form_id", "response_id", "lastSubmittedTime", "answers").write.mode("overwrite").parquet(
            batch_path(f"{work_dir}/responses", batch_id)
        )

    stream = file_stream(spark, responses_path, max_files_per_trigger)
    run_until_drained(stream, handle, f"{work_dir}/checkpoint", "feedback")
    seen = _batches(spark, f"{work_dir}/responses")
    if seen is not None:
        responses = seen.drop("batch_id").dropDuplicates(["form_id", "response_id", "lastSubmittedTime"])
        winners = R.winning_corrections(R.resolve_corrections(forms, responses))
        # Corrections go to the ledger writer as change rows; answered forms close.
        R.correction_changes(winners).write.mode("overwrite").parquet(f"{work_dir}/ledger_changes")
        R.close_review_requests(forms, responses).write.mode("overwrite").parquet(f"{work_dir}/open_forms")
    return feedback_results(spark, qmap, forms, work_dir, as_of)


def feedback_results(
    spark: SparkSession, question_map: dict[str, dict[str, str]], forms: DataFrame, work_dir: str, as_of: str
) -> DataFrame:
    """Manual records and winning corrections from everything the stream has seen."""
    schema = "kind STRING, id STRING, category STRING, response_id STRING"
    seen = _batches(spark, f"{work_dir}/responses")
    if seen is None:
        return spark.createDataFrame([], schema)
    # An edited response may arrive in a later batch, so records come from all responses.
    manual_rows = R.manual_transactions(seen, question_map, F.lit(as_of)).where("complete").select(
        F.lit("manual").alias("kind"), "id", "category", "response_id"
    )
    responses = seen.drop("batch_id").dropDuplicates(["form_id", "response_id", "lastSubmittedTime"])
    winners = R.winning_corrections(R.resolve_corrections(forms, responses))
    corrections = winners.select(
        F.lit("correction").alias("kind"), F.col("record_id").alias("id"), "category", "response_id"
    )
    return manual_rows.unionByName(corrections)
