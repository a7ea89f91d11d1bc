"""Daily spending per category, kept current as records and users' answers arrive.

The stored ledger, the classified topic and the form responses are one stream of events
keyed by transaction.  The state of a transaction is what decides its row: the stored
values, its first change, the last change of each column and the latest answer of each of
its review forms.  None of it depends on the order of arrival.  When a transaction's row
changes, the old row is taken out of the totals and the new one put in.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from billfold.config import list_names, use_utc
from billfold.operators import merge
from billfold.operators import review as R
from billfold.sources import feed as FD
from billfold.sources.sinks import write_table
from billfold.streaming import batch_path, file_stream, run_until_drained

SPENT, RECEIVED = "credit", "debit"
# The columns that a total depends on, by the name they have in the ledger.
COUNTED = ["transaction_date", "category", "category_ml", "transaction_type", "amount"]
ROW = "day string, category string, transaction_type string, amount string, reviewed boolean, kept boolean"
ROW_COLUMNS = [c.split()[0] for c in ROW.split(", ")]
TOTALS = (
    "day DATE, category STRING, transactions BIGINT, spent DOUBLE, received DOUBLE, reviewed BIGINT, kept BIGINT"
)


def _values() -> Column:
    """The counted columns as text, which keeps every double exactly; NaN is no amount."""
    amount = F.when(~F.isnan("amount"), F.col("amount").cast("string")).alias("amount")
    day = F.to_date("transaction_date").cast("string").alias("transaction_date")
    return F.struct(day, "category", "category_ml", "transaction_type", amount)


def _events(rows: DataFrame, id_col: str, kind: str, *body: Column | str) -> DataFrame:
    return rows.select(F.col(id_col).alias("id"), F.lit(kind).alias("kind"), F.to_json(F.struct(*body)).alias("body"))


def _add(held: dict, kind: str, event: dict) -> None:
    """Take one event into a transaction's state."""
    if kind == "stored":
        held["stored"] = event["values"]
    elif kind == "answer":
        latest = [event.get("at", ""), event["response_id"], event.get("answer")]
        held["answers"][event["form_id"]] = max(held["answers"].get(event["form_id"], latest), latest, key=lambda a: a[:2])
    else:
        seq, values = event["seq"], {c: event["values"].get(c) for c in COUNTED if c in event["present"]}
        if held["first"] is None or seq < held["first"][0]:
            held["first"] = [seq, values if event["insert"] else None]
        if not event["insert"]:
            for c, value in values.items():
                if c not in held["later"] or seq > held["later"][c][0]:
                    held["later"][c] = [seq, value]


def _row(held: dict) -> tuple | None:
    """The ledger row that a state stands for, as the totals count it; None without one."""
    answers = [(at, form, answer) for form, (at, _, answer) in held["answers"].items() if answer is not None]
    if held["stored"] is None and held["first"] is None and not answers:
        return None
    row = dict(held["stored"] or {})
    changes = {c: v for c, v in held["later"].items()}
    seq, inserted = held["first"] or (0, None)
    if held["stored"] is None and inserted:
        # An insert counts only as the first change of a new id, so every other change is later.
        changes = {c: [seq, v] for c, v in inserted.items()} | changes
    row |= {c: value for c, (_, value) in changes.items()}
    guess = row.get("category_ml")
    if answers:
        row["category"] = max(answers)[2]
    reviewed = bool(answers) and guess is not None
    amount = row.get("amount") if row.get("transaction_type") in (SPENT, RECEIVED) else None
    return (
        row.get("transaction_date"), row.get("category"), row.get("transaction_type"), amount, reviewed,
        reviewed and row["category"] == guess,
    )


def _moves(_: tuple, events: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The row that leaves the totals (n = -1) and the one that enters them (n = 1), if they differ."""
    held = json.loads(state.get[0]) if state.exists else {"stored": None, "first": None, "later": {}, "answers": {}}
    before = _row(held)
    for some in events:
        for kind, body in zip(some["kind"], some["body"], strict=True):
            _add(held, kind, json.loads(body))
    after = _row(held)
    state.update((json.dumps(held),))
    if before != after:
        rows = [(*row, n) for row, n in ((before, -1), (after, 1)) if row]
        yield pd.DataFrame(rows, columns=[*ROW_COLUMNS, "n"])


def _totals(counts: DataFrame) -> DataFrame:
    def total(kind: str) -> Column:
        amount = F.when(F.col("transaction_type") == kind, F.col("amount").cast("double") * F.col("n"))
        return F.coalesce(F.sum(amount), F.lit(0.0))

    def number(flag: str) -> Column:
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(0))

    return counts.groupBy(F.col("day").cast("date").alias("day"), "category").agg(
        F.sum("n").alias("transactions"), total(SPENT).alias("spent"), total(RECEIVED).alias("received"),
        number("reviewed").alias("reviewed"), number("kept").alias("kept"),
    )


def _last_batch(spark: SparkSession, base: str, before: int | None = None) -> int | None:
    """The newest batch written under ``base``, of those before batch ``before`` if given."""
    done = [int(n.partition("=")[2]) for n in list_names(spark, base) if n.startswith("batch_id=")]
    return max((n for n in done if before is None or n < before), default=None)


def live_dashboard(
    spark: SparkSession,
    ledger_path: str,
    feed_path: str,
    responses_path: str,
    forms: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume what is there and return the totals per day and category.

    A user's answer outranks the category of every record.  Each micro-batch writes the
    totals to ``work_dir/totals/batch_id=N``, and beside them how many rows share a day,
    category and amount: whole numbers, so that no rounding piles up as rows come and go.  A
    batch that runs again overwrites its output, starting from the batch before it.

    Dates and amounts may be null; a null or NaN amount adds nothing.  ``forms`` must hold
    the form of a response when the response arrives.
    """
    use_utc(spark)
    ledger = file_stream(spark, ledger_path, max_files_per_trigger)
    changes = FD.accepted_changes(file_stream(spark, feed_path, max_files_per_trigger))
    asked = R.review_records(forms).where(F.col("record_id").isNotNull())
    answers = file_stream(spark, responses_path, max_files_per_trigger).join(asked, "form_id")
    insert = F.coalesce(merge.mode_by_source() == merge.INSERT, F.lit(False)).alias("insert")
    events = (
        _events(ledger, "id", "stored", _values().alias("values"))
        .unionByName(_events(changes, "id", "change", "seq", insert, "present", _values().alias("values")))
        .unionByName(_events(
            answers, "record_id", "answer", "form_id", "response_id", F.col("lastSubmittedTime").alias("at"),
            R.review_answer(F.col("answers")).alias("answer"),
        ))
    )
    moves = events.groupBy("id").applyInPandasWithState(
        _moves, f"{ROW}, n long", "held string", "update", GroupStateTimeout.NoTimeout
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        last = _last_batch(spark, f"{work_dir}/counts", batch_id)
        if last is not None:
            batch = batch.unionByName(spark.read.parquet(batch_path(f"{work_dir}/counts", last)))
        counts = batch.groupBy(*ROW_COLUMNS).agg(F.sum("n").alias("n")).where("n != 0")
        counts = write_table(counts, batch_path(f"{work_dir}/counts", batch_id), "overwrite")
        write_table(_totals(counts), batch_path(f"{work_dir}/totals", batch_id), "overwrite")

    run_until_drained(moves, handle, f"{work_dir}/checkpoint", "live_dashboard", "update")
    last = _last_batch(spark, f"{work_dir}/totals")
    if last is None:
        return spark.createDataFrame([], TOTALS)
    return spark.read.parquet(batch_path(f"{work_dir}/totals", last))
