"""Streams give the batch result whatever the micro-batch boundaries and restarts."""

import os

from pyspark.sql import functions as F

from billfold.operators import merge
from billfold.operators import messages as M
from billfold.operators import review as R
from billfold.plans import ledger as L
from billfold.plans import review as PR
from billfold.sources import feed as FD
from billfold.streaming import jobs


def _land(df, folder, order_col, parts):
    """Write ``df`` into ``folder`` as ``parts`` files, one write per slice in order."""
    bounds = df.select(F.percentile_approx(order_col, [i / parts for i in range(1, parts)])).first()[0]
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        df.where(cond).coalesce(1).write.mode("append").parquet(folder)


def _rows(df, key):
    return sorted((tuple(r) for r in df.select(*key, *[c for c in df.columns if c not in key]).collect()),
                  key=lambda t: tuple(str(x) for x in t))


def test_ingest_stream_equals_batch_across_restart(spark, sf01, scratch):
    msgs = spark.read.parquet(f"{sf01}/mail_messages.parquet")
    landing, later = f"{scratch}/landing", f"{scratch}/later"
    _land(msgs, later, "internal_date", 4)
    files = sorted((f for f in os.listdir(later) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(os.path.join(later, f)))
    os.makedirs(landing)
    work = f"{scratch}/work"
    for i, name in enumerate(files):
        os.link(os.path.join(later, name), os.path.join(landing, f"{i:03d}-{name}"))
        if i in (1, len(files) - 1):  # stop and restart from the checkpoint twice
            got = jobs.ingest_mail_stream(spark, landing, work, max_files_per_trigger=1)
    labelled = msgs.where(F.forall(F.array(F.lit("INBOX"), F.lit("Label_7302214459")),
                                   lambda x: F.array_contains(F.coalesce("label_ids", F.array()), x)))
    keys = labelled.select(*M.MESSAGE_KEY).distinct()
    want = M.extract_transactions(msgs.join(keys, M.MESSAGE_KEY, "left_semi"), F.lit("2024-02-01 00:00:00"))
    key = ["mailbox_id", "message_id"]
    assert _rows(got.select(*want.columns), key) == _rows(want, key)


def test_ledger_stream_equals_merged_ledger(spark, sf01, scratch):
    feed = spark.read.parquet(f"{sf01}/transaction_feed.parquet")
    landing = f"{scratch}/feed"
    _land(feed, landing, "seq", 3)
    ledger = spark.read.parquet(f"{sf01}/ledger.parquet")
    work = f"{scratch}/ledger-work"
    got = jobs.ledger_stream(spark, landing, ledger, work, max_files_per_trigger=1)
    again = jobs.ledger_stream(spark, landing, ledger, work, max_files_per_trigger=1)  # restart: nothing new
    outcomes, want = merge.apply_changes(L._ledger(spark, sf01), L._changes(spark, sf01))
    assert _rows(got, ["id"]) == _rows(want, ["id"])
    assert _rows(again, ["id"]) == _rows(want, ["id"])
    requests = jobs.review_outbox(spark, work).select("record_id", "prompt")
    assert _rows(requests, ["record_id"]) == _rows(R.review_requests(outcomes).select("record_id", "prompt"), ["record_id"])


def test_feedback_stream_equals_batch(spark, sf01, scratch):
    responses = spark.read.parquet(f"{sf01}/form_responses.parquet")
    landing = f"{scratch}/responses"
    _land(responses.withColumn("_t", F.pmod(F.xxhash64("response_id"), F.lit(1000))), landing, "_t", 2)
    questions = spark.read.parquet(f"{sf01}/form_questions.parquet")
    forms = spark.read.parquet(f"{sf01}/review_forms.parquet")
    got = jobs.feedback_stream(spark, landing, questions, forms, f"{scratch}/fb", max_files_per_trigger=1)
    manual = PR.manual_transactions(spark, sf01).where("complete").select(
        F.lit("manual").alias("kind"), "id", "category", "response_id")
    winners = R.winning_corrections(R.resolve_corrections(forms, responses)).select(
        F.lit("correction").alias("kind"), F.col("record_id").alias("id"), "category", "response_id")
    want = manual.unionByName(winners)
    assert _rows(got, ["kind", "id"]) == _rows(want, ["kind", "id"])


def test_classify_stream_picks_up_new_model(spark, sf01, scratch):
    from billfold.operators import model as MD
    from billfold.plans.model import _labelled, publish_model

    model_dir = f"{scratch}/models"
    rows = _labelled(spark, sf01)
    first = publish_model(MD.fit_text_model(rows), model_dir)
    feed = spark.read.parquet(f"{sf01}/transaction_feed.parquet")
    landing = f"{scratch}/feed"
    _land(feed, landing, "seq", 2)
    work = f"{scratch}/classify"
    out1 = jobs.classify_stream(spark, landing, model_dir, work, max_files_per_trigger=1)
    assert {r.model_version for r in out1.collect()} == {first}
    second = publish_model(MD.fit_text_model(rows.limit(50)), model_dir)
    extra = f"{scratch}/extra"
    feed.where(F.col("topic") == "transactions").limit(5).withColumn("seq", F.col("seq") + 1).write.parquet(extra)
    for name in os.listdir(extra):
        if name.endswith(".parquet"):
            os.link(os.path.join(extra, name), os.path.join(landing, "zz-" + name))
    out2 = jobs.classify_stream(spark, landing, model_dir, work, max_files_per_trigger=1)
    assert {r.model_version for r in out2.collect()} == {first, second}
    records = FD.read_transaction_feed(feed).where(F.col("topic") == "transactions")
    assert out1.count() == records.count()


def test_ledger_stream_survives_a_retried_batch(spark, sf01, scratch):
    feed = spark.read.parquet(f"{sf01}/transaction_feed.parquet")
    landing = f"{scratch}/feed"
    _land(feed, landing, "seq", 3)
    ledger = spark.read.parquet(f"{sf01}/ledger.parquet")
    work = f"{scratch}/ledger-retry"
    jobs.ledger_stream(spark, landing, ledger, work, max_files_per_trigger=1)
    commits = f"{work}/checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Forget that the last batch committed, as if the query died after writing its output;
    # the restart runs the same batch id again.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    got = jobs.ledger_stream(spark, landing, ledger, work, max_files_per_trigger=1)
    outcomes, want = merge.apply_changes(L._ledger(spark, sf01), L._changes(spark, sf01))
    assert _rows(got, ["id"]) == _rows(want, ["id"])
    requests = jobs.review_outbox(spark, work).select("record_id")
    assert requests.count() == requests.distinct().count()
    assert _rows(requests, ["record_id"]) == _rows(R.review_requests(outcomes).select("record_id"), ["record_id"])
