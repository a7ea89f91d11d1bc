"""Jobs over review forms, form responses, push notifications and manual entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.config import DEFAULT_AS_OF, FORM_MIME_TYPE, LEDGER_COLUMNS, SOURCE_MANUAL, run_dir, use_utc
from billfold.operators import audit as A
from billfold.operators import merge
from billfold.operators import messages as M
from billfold.operators import review as R
from billfold.plans import ledger as L
from billfold.plans.mail import MAIL_COLUMNS, _as_of, _mail
from billfold.sources.notifications import decode_push_notifications as decode_envelopes
from billfold.sources.sinks import write_table, write_topic
from billfold.sources.tables import read_table

MANUAL_COLUMNS = [
    "id", "response_id", "transaction_type", "amount", "transaction_date", "category", "description",
    "updated_at", "pipeline_source",
]


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "form_responses", ["form_id", "response_id", "lastSubmittedTime", "answers"])


def _forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "review_forms")


def review_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One review request per email transaction newly inserted into the ledger."""
    outcomes, _ = merge.apply_changes(L._ledger(spark, tables_dir), L._changes(spark, tables_dir))
    out = run_dir(spark, "review-requests")
    requests = write_table(R.review_requests(outcomes), f"{out}/outbox")
    return requests.select("form_id", "record_id", "name", "prompt", "options")


def review_emails(
    spark: SparkSession,
    tables_dir: str,
    sender: str = R.DEFAULT_SENDER,
    to: str = R.DEFAULT_RECIPIENT,
    form_url: str = R.DEFAULT_FORM_URL,
) -> DataFrame:
    """The notification email of every review request."""
    outcomes, _ = merge.apply_changes(L._ledger(spark, tables_dir), L._changes(spark, tables_dir))
    out = run_dir(spark, "review-emails")
    return write_table(R.review_emails(R.review_requests(outcomes), sender, to, form_url), f"{out}/outbox")


def find_review_requests(
    spark: SparkSession,
    tables_dir: str,
    name: str | None = None,
    mime_type: str = FORM_MIME_TYPE,
    before: str | None = "2025-01-01 00:00:00",
) -> DataFrame:
    """Review forms by exact name, file type and creation time."""
    return R.find_review_requests(_forms(spark, tables_dir), name, mime_type, before)


def latest_form_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest response of each form."""
    return R.latest_responses(_responses(spark, tables_dir)).drop("answers")


def _question_map(spark: SparkSession, tables_dir: str) -> dict[str, dict[str, str]]:
    return R.question_map_of(read_table(spark, tables_dir, "form_questions"))


def manual_transactions(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each manual-entry response as a transaction record, incomplete ones flagged."""
    rows = R.manual_transactions(_responses(spark, tables_dir), _question_map(spark, tables_dir), _as_of(as_of))
    return rows.drop("form_id")


def decode_push_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushed notification bodies sorted into empty, malformed and valid."""
    use_utc(spark)
    return decode_envelopes(read_table(spark, tables_dir, "push_envelopes"))


def log_manual_entries(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Publish manual-entry submissions as transaction records.

    Triggered by valid notifications for the manual form: every response of a
    notified form is converted, so close submissions are not lost and
    redeliveries add nothing.  Incomplete responses go to a quarantine.
    """
    out_dir = out_dir or run_dir(spark, "manual-entries")
    qmap = _question_map(spark, tables_dir)
    notes = decode_envelopes(read_table(spark, tables_dir, "push_envelopes"))
    notified = notes.where(
        (F.col("status") == "valid") & (F.col("endpoint") == SOURCE_MANUAL) & F.col("form_id").isin(list(qmap))
    ).select("form_id").distinct()
    rows = R.manual_transactions(_responses(spark, tables_dir), qmap, _as_of(as_of))
    rows = write_table(rows.join(notified, "form_id", "left_semi"), f"{out_dir}/converted")
    write_table(rows.where(~F.col("complete")), f"{out_dir}/quarantine")
    records = rows.where(F.col("complete")).select(*MANUAL_COLUMNS)
    write_topic(
        records.select(
            "id", F.lit(None).cast("string").alias("message_id"), "transaction_type", "amount", "transaction_date",
            "category", "description", "updated_at", "pipeline_source",
        ),
        f"{out_dir}/transactions",
        ["id", "message_id", "transaction_type", "amount", "transaction_date", "category", "description",
         "updated_at", "pipeline_source"],
    )
    return records


def resolve_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answered review form's latest answer paired with its record id."""
    return R.resolve_corrections(_forms(spark, tables_dir), _responses(spark, tables_dir))


def _winners(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.winning_corrections(R.resolve_corrections(_forms(spark, tables_dir), _responses(spark, tables_dir)))


def apply_category_corrections(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply users' answers to ledger categories, then close the answered forms."""
    out_dir = out_dir or run_dir(spark, "corrections")
    ledger = L._ledger(spark, tables_dir)
    winners = _winners(spark, tables_dir)
    _, merged = merge.update_records(ledger, R.correction_changes(winners))
    merged = write_table(merged.select(*LEDGER_COLUMNS), f"{out_dir}/ledger")
    write_table(R.close_review_requests(_forms(spark, tables_dir), _responses(spark, tables_dir)), f"{out_dir}/forms")
    corrected = winners.select(F.col("record_id").alias("id"))
    return merged.join(corrected, "id", "left_semi")


def close_review_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove answered review forms; the open ones remain."""
    out_dir = out_dir or run_dir(spark, "open-forms")
    return write_table(R.close_review_requests(_forms(spark, tables_dir), _responses(spark, tables_dir)),
                       f"{out_dir}/forms")


def _reviewed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.reviewed_records(L._ledger(spark, tables_dir), _winners(spark, tables_dir))


def feedback_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the model's guess survived review, per guessed category and overall."""
    return R.feedback_accuracy(_reviewed(spark, tables_dir))


def feedback_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed records counted by the model's guess and the user's answer."""
    return R.feedback_confusion(_reviewed(spark, tables_dir))


def combined(outcomes: DataFrame, manual: DataFrame, as_of: str) -> DataFrame:
    """Bag union of extracted mail and complete manual entries, amounts and dates as written."""
    email = M.transaction_rows(outcomes, _as_of(as_of), amount_as_text=True)
    manual = manual.where("complete").select(
        "id", F.lit(None).cast("string").alias("message_id"), F.lit(None).cast("string").alias("mailbox_id"),
        "transaction_type", F.col("amount").alias("amount_text"), "transaction_date", "description", "category",
        "updated_at", "pipeline_source",
    )
    email = email.select(
        "id", "message_id", "mailbox_id", "transaction_type", "amount_text", "transaction_date", "description",
        F.lit(None).cast("string").alias("category"), "updated_at", "pipeline_source",
    )
    return email.unionByName(manual)


def combine_sources(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bag union of email-extracted and complete manual transactions."""
    outcomes = M.extraction_outcomes(_mail(spark, tables_dir, MAIL_COLUMNS))
    manual = R.manual_transactions(_responses(spark, tables_dir), _question_map(spark, tables_dir), _as_of(as_of))
    return combined(outcomes, manual, as_of)


def missed_review_requests(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    sender: str = R.DEFAULT_SENDER,
    to: str = R.DEFAULT_RECIPIENT,
    form_url: str = R.DEFAULT_FORM_URL,
) -> DataFrame:
    """Ask for the reviews that a broken-off run never requested: one per stored email record without a form."""
    out_dir = out_dir or run_dir(spark, "missed-reviews")
    found = A.missed_review_requests(L._ledger(spark, tables_dir), _forms(spark, tables_dir))
    requests = write_table(found, f"{out_dir}/outbox/review_requests")
    write_table(R.review_emails(requests, sender, to, form_url), f"{out_dir}/outbox/review_emails")
    return requests.select("form_id", "record_id", "name", "prompt", "options")
