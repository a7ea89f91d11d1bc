"""Large values, many tokens, nested keys, and streams whose input arrives out of order."""

import base64
import json

from pyspark.sql import functions as F

from billfold.functions.money import prompt_amount
from billfold.operators import merge
from billfold.operators import messages as M
from billfold.operators import model as MD
from billfold.sources import feed as FD
from billfold.sources.sinks import record_json
from billfold.streaming import jobs

FEED = "seq BIGINT, topic STRING, value STRING"


def test_large_amounts_are_written_out(spark):
    df = spark.createDataFrame([(1e20,), (1000.0,), (4.99,), (1e40,), (None,)], "a DOUBLE")
    got = [r.p for r in df.select(prompt_amount(F.col("a")).alias("p")).collect()]
    assert got == ["100000000000000000000.0", "1000.0", "4.99", "1.0E40", "None"]


def test_no_token_is_dropped_from_a_large_vocabulary(spark):
    # Made-up descriptions with 300,000 distinct tokens.
    rows = spark.range(3000).select(
        F.array_join(F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.concat(F.lit("t"), F.col("id") * 100 + i)), " ")
        .alias("description"), (F.col("id") % 9).cast("int").alias("label"))
    assert len(MD.fit_text_model(rows).stages[1].vocabulary) == 300_000


def test_only_the_top_level_amount_counts(spark):
    values = ['{"id":"a","meta":{"amount":1.5},"amount":2.50}', '{"amount" : 10, "id":"b"}', '{"id":"c","amount":"$5.00"}',
              '{"id":"d","description":"\\"amount\\": 7, ","amount":3.0}', '{"id":"e","amount":null}']
    df = spark.createDataFrame([(i, "transactions", v) for i, v in enumerate(values)], FEED)
    got = {r.id: r.amount_text for r in FD.read_transaction_feed(df).collect()}
    assert got == {"a": "2.50", "b": "10", "c": "$5.00", "d": "3.0", "e": None}


def test_ledger_stream_applies_changes_by_position_not_arrival(spark, scratch):
    record = '{{"id":"a","pipeline_source":"log_transaction_form_submission","category":"{}"}}'
    landing = f"{scratch}/feed"
    for seq, category in [(10, "Travel"), (5, "Food")]:  # the later change arrives first
        row = [(seq, "classified_transactions", record.format(category))]
        spark.createDataFrame(row, FEED).coalesce(1).write.mode("append").parquet(landing)
    got = jobs.ledger_stream(spark, landing, merge.empty_ledger(spark), f"{scratch}/work", max_files_per_trigger=1)
    assert [(r.id, r.category) for r in got.collect()] == [("a", "Travel")]


def test_ingest_stream_lets_a_later_copy_replace_a_record(spark, scratch):
    subject = "Subject: Credit card transaction exceeds alert limit you set\r\n\r\n"
    good, bad = (base64.urlsafe_b64encode((subject + body).encode()).decode()
                 for body in ("Amount: *$5.00*\r\nDate: *March 07, 2024*\r\nWhere: *SHOP*\r\n", "nothing here"))
    labels = ["INBOX", "Label_7302214459"]
    copies = [  # made-up messages: a newer copy without fields, and labels on another copy than the newest
        ("replaced", 1, labels, good), ("replaced", 2, labels, bad),
        ("labelled", 1, labels, bad), ("labelled", 2, [], good),
    ]
    for name, day, label_ids, raw in copies:
        row = [("box", name, label_ids, day, raw, {"headers": []})]
        spark.createDataFrame(row, "mailbox_id STRING, message_id STRING, label_ids ARRAY<STRING>, internal_date BIGINT, "
                              "raw STRING, payload STRUCT<headers: ARRAY<STRUCT<name: STRING, value: STRING>>>"
                              ).coalesce(1).write.mode("append").parquet(f"{scratch}/mail")
    got = jobs.ingest_mail_stream(spark, f"{scratch}/mail", f"{scratch}/work", max_files_per_trigger=1)
    assert [(r.message_id, r.amount) for r in got.collect()] == [("labelled", 5.0)]
    sent, withdrawn = (
        {r.value for r in spark.read.text(f"{scratch}/work/{topic}").collect()} for topic in ("transactions", "withdrawals")
    )
    assert {json.loads(value)["message_id"] for value in withdrawn} == {"replaced"}
    assert sent - withdrawn == {r.value for r in got.select(record_json(got, jobs.TRANSACTION_COLUMNS).alias("value")).collect()}


def test_reviews_are_requested_by_position_not_arrival(spark, scratch):
    landing, work = f"{scratch}/feed", f"{scratch}/work"

    def arrive(seq, id, source):
        row = [(seq, "classified_transactions", json.dumps({"id": id, "pipeline_source": source}))]
        spark.createDataFrame(row, FEED).coalesce(1).write.mode("append").parquet(landing)

    def run():
        jobs.ledger_stream(spark, landing, merge.empty_ledger(spark), work, max_files_per_trigger=1)
        return sorted(r.record_id for r in jobs.review_outbox(spark, work).collect())

    arrive(10, "typed first", "parse_email")
    arrive(5, "typed first", "log_transaction_form_submission")
    arrive(7, "from mail", "parse_email")
    arrive(8, "from mail", "parse_email")
    assert run() == ["from mail"]
    arrive(20, "from mail", "parse_email")
    arrive(21, "later", "parse_email")
    assert run() == ["from mail", "later"]
