"""Review requests, form responses, manual entries and category corrections.

Every new email transaction gets a review form naming the model's guess; the
user's answer comes back as a form response and patches the ledger's
``category``.  Manual entries arrive as responses to one fixed form whose five
questions map to ledger fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.config import (
    FORM_MIME_TYPE,
    REVIEW_OPTIONS,
    SOURCE_CORRECTION,
    SOURCE_EMAIL,
    SOURCE_MANUAL,
    STATUS_INSERTED,
)
from billfold.functions.dates import long_date, rfc3339_instant
from billfold.functions.ids import uuid5_dns
from billfold.functions.money import prompt_amount

DEFAULT_SENDER = "ledger-bot@mail.example"
DEFAULT_RECIPIENT = "owner@mail.example"
DEFAULT_FORM_URL = "https://forms.example/d/{}/viewform"

MANUAL_FIELDS = ["transaction_type", "amount", "transaction_date", "category", "description"]

# Prompt text of a review form, before the record's details.
PROMPT_HEAD = (
    'A transaction was recorded with the following details. It was automatically assigned to the following '
    'category: "{guess}". If this is inaccurate, please assign an appropriate category.'
)


def category_or_guess() -> Column:
    """The user's category unless null or empty, else the model's guess."""
    cat = F.col("category")
    return F.when(cat.isNotNull() & (cat != F.lit("")), cat).otherwise(F.col("category_ml"))


def _shown(c: Column) -> Column:
    """A value as the prompt template shows it: null renders as ``None``."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def review_requests(outcomes: DataFrame) -> DataFrame:
    """One review request per change inserted from email, with the conformed values."""
    return form_requests(outcomes.where((F.col("status") == STATUS_INSERTED) & (F.col("pipeline_source") == SOURCE_EMAIL)))


def form_requests(transactions: DataFrame) -> DataFrame:
    """The review form to make for each transaction.

    Besides the form fields it keeps ``description`` and ``category_ml`` for the
    notification email.
    """
    head = F.concat(
        F.lit(PROMPT_HEAD.split("{guess}")[0]), _shown(F.col("category_ml")), F.lit(PROMPT_HEAD.split("{guess}")[1])
    )
    details = F.concat(
        F.lit('Record ID: "'), _shown(F.col("id")),
        F.lit('"; Message ID: "'), _shown(F.col("message_id")),
        F.lit('"; Transaction Type: "'), _shown(F.col("transaction_type")),
        F.lit('"; Transaction Date: "'), _shown(long_date(F.col("transaction_date"))),
        F.lit('"; Description: "'), _shown(F.col("description")),
        F.lit('"; Amount: "'), prompt_amount(F.col("amount")),
        F.lit('"'),
    )
    return transactions.select(
        uuid5_dns(F.concat(F.lit("review-form:"), F.col("id"))).alias("form_id"),
        F.col("id").alias("record_id"),
        F.concat(F.lit('Categorize "'), _shown(F.col("description")), F.lit('" Transaction')).alias("name"),
        F.concat(head, F.lit("\t"), details).alias("prompt"),
        F.array(*[F.lit(o) for o in REVIEW_OPTIONS]).alias("options"),
        "description",
        "category_ml",
    )


def _fill_template(template: str, value: Column) -> Column:
    before, _, after = template.partition("{}")
    return F.concat(F.lit(before), value, F.lit(after))


def _mime_header_text(value: Column) -> Column:
    """A header value, as an RFC 2047 encoded word when it is not plain ASCII."""
    encoded = F.concat(F.lit("=?utf-8?b?"), F.regexp_replace(F.base64(F.encode(value, "UTF-8")), r"\s", ""), F.lit("?="))
    return F.when(value.rlike(r"^[\x20-\x7e]*$"), value).otherwise(encoded)


def review_emails(requests: DataFrame, sender: str, to: str, form_url: str) -> DataFrame:
    """The notification email of each review request: subject, text and raw message."""
    text = F.concat(
        F.lit('The transaction "'), _shown(F.col("description")),
        F.lit('" was automatically categorized as "'), _shown(F.col("category_ml")), F.lit('".'),
        F.lit("\n\nIf this is inaccurate, please visit the following link to reassign the appropriate category: \n"),
        _fill_template(form_url, F.col("form_id")),
    )
    staged = requests.select("form_id", F.col("name").alias("subject"), text.alias("text"))
    mime = F.concat(
        F.lit('Content-Type: text/plain; charset="utf-8"\nMIME-Version: 1.0\nContent-Transfer-Encoding: 8bit\n'),
        F.lit(f"to: {to}\nfrom: {sender}\nsubject: "), _mime_header_text(F.col("subject")), F.lit("\n\n"),
        F.col("text"),
    )
    b64 = F.regexp_replace(F.base64(F.encode(mime, "UTF-8")), r"\s", "")
    return staged.select("form_id", "subject", "text", F.translate(b64, "+/", "-_").alias("raw"))


def find_review_requests(
    forms: DataFrame, name: str | None, mime_type: str = FORM_MIME_TYPE, before: str | None = None
) -> DataFrame:
    """Forms with exactly this name and file type created before ``before``.

    ``name=None`` matches every name and ``before=None`` every creation time.
    """
    cond = F.col("mime_type") == F.lit(mime_type)
    if name is not None:
        cond = cond & (F.col("name") == F.lit(name))
    if before is not None:
        cond = cond & (F.col("created_at") < F.lit(before).cast("timestamp"))
    return forms.where(cond).select("form_id", "name", "mime_type", "created_at")


def latest_responses(responses: DataFrame) -> DataFrame:
    """Newest response per form: greatest ``lastSubmittedTime`` text, ties to greatest id.

    Times compare as text, so ``...:05Z`` sorts after ``...:05.615Z``.  The
    winning row's answers are carried along.
    """
    best = F.max_by(
        F.struct("response_id", "lastSubmittedTime", "answers"), F.struct("lastSubmittedTime", "response_id")
    ).alias("_r")
    return responses.groupBy("form_id").agg(best).select(
        "form_id",
        F.col("_r.response_id").alias("response_id"),
        F.col("_r.lastSubmittedTime").alias("lastSubmittedTime"),
        rfc3339_instant(F.col("_r.lastSubmittedTime")).alias("submitted_at"),
        F.col("_r.answers").alias("answers"),
    )


def first_answer(answers: Column, question_id: Column) -> Column:
    """First text value of the answer to ``question_id``; null if unanswered."""
    entry = F.try_element_at(answers, question_id)
    return F.get(entry["textAnswers"]["answers"], 0)["value"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per (form_id, response_id): a repeated listing keeps its latest text time."""
    best = F.max_by(F.struct("lastSubmittedTime", "answers"), F.col("lastSubmittedTime")).alias("_r")
    return responses.groupBy("form_id", "response_id").agg(best).select(
        "form_id", "response_id", "_r.lastSubmittedTime", "_r.answers"
    )


def manual_transactions(responses: DataFrame, question_map: dict[str, dict[str, str]], as_of: Column) -> DataFrame:
    """Each response to a manual-entry form as a transaction record.

    ``question_map`` maps a form id to ``{field: question_id}`` for the five
    fields.  ``complete`` is true when all five were answered.
    """
    forms = list(question_map)
    rows = distinct_responses(responses.where(F.col("form_id").isin(forms)))

    def field(name: str) -> Column:
        expr = None
        for form_id, fields in question_map.items():
            qid = fields.get(name)
            value = first_answer(F.col("answers"), F.lit(qid)) if qid else F.lit(None).cast("string")
            expr = F.when(F.col("form_id") == form_id, value) if expr is None else expr.when(
                F.col("form_id") == form_id, value
            )
        return expr

    values = {f: field(f) for f in MANUAL_FIELDS}
    complete = F.lit(True)
    for f in MANUAL_FIELDS:
        complete = complete & F.col(f).isNotNull()
    out = rows.select(
        "form_id",
        uuid5_dns(F.concat(F.col("form_id"), F.lit(":"), F.col("response_id"))).alias("id"),
        "response_id",
        *[values[f].alias(f) for f in MANUAL_FIELDS],
    )
    return out.select(
        "form_id", "id", "response_id", *MANUAL_FIELDS, complete.alias("complete"),
        as_of.cast("timestamp").alias("updated_at"), F.lit(SOURCE_MANUAL).alias("pipeline_source"),
    )


def question_map_of(questions: DataFrame) -> dict[str, dict[str, str]]:
    """The manual-entry forms' question ids by field.

    The question table describes a handful of questions per form, so it is
    read to the driver once to build column expressions.
    """
    out: dict[str, dict[str, str]] = {}
    for r in questions.select("form_id", "field", "question_id").distinct().orderBy("form_id", "field").collect():
        out.setdefault(r.form_id, {}).setdefault(r.field, r.question_id)
    return out


def record_id_of(prompt: Column) -> Column:
    """The ledger id that a review form's prompt names; null if it names none."""
    record = F.regexp_substr(prompt, F.lit(r'(?s)Record ID: ".*?"'))
    return F.regexp_extract(record, r'(?s)Record ID: "(.*?)"', 1)


def review_records(forms: DataFrame) -> DataFrame:
    """Every review form with the record id from its prompt, null if the prompt names none."""
    review_forms = forms.where((F.col("mime_type") == FORM_MIME_TYPE) & F.col("prompt").isNotNull())
    return review_forms.select("form_id", record_id_of(F.col("prompt")).alias("record_id"))


def review_answer(answers: Column) -> Column:
    """The category given in a response to a review form, which asks only for that."""
    return F.get(F.get(F.map_values(answers), 0)["textAnswers"]["answers"], 0)["value"]


def resolve_corrections(forms: DataFrame, responses: DataFrame) -> DataFrame:
    """Each answered review form's latest answer with the record id from its prompt."""
    return review_records(forms).join(latest_responses(responses), "form_id").select(
        "form_id", "record_id", "response_id", "lastSubmittedTime", review_answer(F.col("answers")).alias("category")
    )


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """Per record id, the correction with the greatest text time, then form id."""
    usable = corrections.where(F.col("record_id").isNotNull() & F.col("category").isNotNull())
    best = F.max_by(F.struct("form_id", "response_id", "lastSubmittedTime", "category"),
                    F.struct("lastSubmittedTime", "form_id")).alias("_w")
    return usable.groupBy("record_id").agg(best).select(
        "record_id", "_w.form_id", "_w.response_id", "_w.lastSubmittedTime", "_w.category"
    )


def correction_changes(winners: DataFrame) -> DataFrame:
    """Winning corrections as change rows carrying id, category and pipeline_source."""
    return winners.select(
        F.lit(0).cast("bigint").alias("seq"),
        F.col("record_id").alias("id"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("message_id", "string"), ("transaction_type", "string"), ("amount", "double"),
            ("transaction_date", "timestamp"), ("description", "string"), ("category_ml", "string"),
        ]],
        "category",
        F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(SOURCE_CORRECTION).alias("pipeline_source"),
        F.array(F.lit("category"), F.lit("id"), F.lit("pipeline_source")).alias("present"),
    )


def close_review_requests(forms: DataFrame, responses: DataFrame) -> DataFrame:
    """Forms still open: those with no response at all."""
    return forms.join(responses.select("form_id").distinct(), "form_id", "left_anti").select(
        "form_id", "name", "mime_type", "created_at"
    )


def reviewed_records(ledger: DataFrame, winners: DataFrame) -> DataFrame:
    """Winning corrections of stored rows that had a guess: (category_ml, answer)."""
    guessed = ledger.where(F.col("category_ml").isNotNull()).select("id", "category_ml")
    return winners.join(guessed, winners.record_id == guessed.id).select("category_ml", "category")


def feedback_accuracy(reviewed: DataFrame) -> DataFrame:
    """Share of reviewed guesses the user kept, per guessed category and overall."""
    kept = (F.col("category") == F.col("category_ml")).cast("bigint")
    agg = reviewed.rollup("category_ml").agg(F.count(F.lit(1)).alias("reviewed"), F.sum(kept).alias("kept"))
    return agg.select(
        "category_ml", "reviewed", F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"),
        (F.col("kept") / F.col("reviewed")).alias("accuracy"),
    )


def feedback_confusion(reviewed: DataFrame) -> DataFrame:
    """Reviewed records counted by guess and answer."""
    return reviewed.groupBy("category_ml", "category").agg(F.count(F.lit(1)).alias("n"))
