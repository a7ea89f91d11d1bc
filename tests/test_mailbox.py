"""Scans, cursors and change-log flattening against brute-force Python."""

import datetime

import pytest
from pyspark.sql import functions as F

from billfold.config import DEFAULT_LABELS
from billfold.plans import mail as P

SCALES = ["sf0.01", "odd"]


def _messages(spark, folder):
    return [r.asDict(recursive=True) for r in spark.read.parquet(f"{folder}/mail_messages.parquet").collect()]


def _receipts(spark, folder):
    return {(r.mailbox_id, r.message_id): r.received_at for r in P.received_times(spark, folder).collect()}


def _latest_cursor(rows, value):
    out = {}
    for r in rows:
        k = r["mailbox_id"]
        if k not in out or (r["updated_at"], r["id"]) > (out[k]["updated_at"], out[k]["id"]):
            out[k] = r
    return {k: r[value] for k, r in out.items()}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("match", ["all", "any"])
def test_scan_mailbox(spark, data_root, scale, match):
    folder = f"{data_root}/{scale}"
    rows = _messages(spark, folder)
    test = all if match == "all" else any
    want = {(r["mailbox_id"], r["message_id"]) for r in rows if test(l in (r["label_ids"] or []) for l in DEFAULT_LABELS)}
    got = {(r.mailbox_id, r.message_id) for r in P.scan_mailbox(spark, folder, match=match).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_cursor_scans(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    receipts = _receipts(spark, folder)
    cursors = [r.asDict() for r in spark.read.parquet(f"{folder}/message_cursors.parquet").collect()]
    latest = _latest_cursor(cursors, "message_id")
    got_latest = {r.mailbox_id: r.message_id for r in P.latest_message_cursor(spark, folder).collect()}
    assert got_latest == latest
    times = {mb: receipts.get((mb, mid)) for mb, mid in latest.items()}
    want = {k for k, t in receipts.items() if times.get(k[0]) is None or t is None or t >= times[k[0]]}
    got = {(r.mailbox_id, r.message_id) for r in P.messages_since_cursor(spark, folder).collect()}
    assert got == want
    newest = {}
    for (mb, mid), t in receipts.items():
        if t is not None and (mb not in newest or (t, mid) > newest[mb]):
            newest[mb] = (t, mid)
    got_newest = {r.mailbox_id: (r.received_at, r.message_id) for r in P.latest_message(spark, folder).collect()}
    assert got_newest == newest


@pytest.mark.parametrize("scale", SCALES)
def test_added_messages(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    pages = [r.asDict(recursive=True) for r in spark.read.parquet(f"{folder}/mail_history.parquet").collect()]
    hc = [r.asDict() for r in spark.read.parquet(f"{folder}/history_cursors.parquet").collect()]
    start = {mb: (int(v) if v is not None and v.strip().lstrip("-").isdigit() else None)
             for mb, v in _latest_cursor(hc, "history_id").items()}
    want = {}
    for p in pages:
        for e in p["history"] or []:
            try:
                eid = int(e["id"])
            except (TypeError, ValueError):
                continue
            if e["messagesAdded"] is None:
                continue
            s = start.get(p["mailbox_id"])
            if s is not None and eid <= s:
                continue
            for a in e["messagesAdded"]:
                m = a["message"]
                if m["labelIds"] is not None and "Label_7302214459" in m["labelIds"]:
                    k = (p["mailbox_id"], m["id"], m["threadId"])
                    want[k] = min(want.get(k, eid), eid)
    got = {(r.mailbox_id, r.message_id, r.thread_id): r.first_history_id for r in P.added_messages(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_incremental_rounds_match_round_by_round_replay(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    rows = _messages(spark, folder)
    receipts = _receipts(spark, folder)
    extracted = {(r.mailbox_id, r.message_id) for r in P.extract_transactions(spark, folder).collect()}
    starts = [datetime.datetime(2024, m, 1, tzinfo=datetime.timezone.utc) for m in range(2, 13)]
    starts.append(datetime.datetime(2025, 1, 1, tzinfo=datetime.timezone.utc))
    cursor = {}
    first_round = {}
    for i, end in enumerate(starts, start=1):
        limit = end.timestamp() * 1000
        seen = {(r["mailbox_id"], r["message_id"]) for r in rows
                if r["internal_date"] < limit and all(l in (r["label_ids"] or []) for l in DEFAULT_LABELS)}
        scanned = {}
        for k in seen:
            t = receipts[k]
            c = cursor.get(k[0])
            if c is None or t is None or t >= c:
                scanned.setdefault(k[0], []).append(k)
        for mb, keys in scanned.items():
            for k in keys:
                if k in extracted:
                    first_round.setdefault(k, i)
            times = [receipts[k] for k in keys if receipts[k] is not None]
            if times:
                cursor[mb] = max(times)
    got = {(r.mailbox_id, r.message_id): r.round for r in P.incremental_ingest_rounds(spark, folder).collect()}
    assert got == first_round
