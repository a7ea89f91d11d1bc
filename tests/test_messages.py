"""Message decoding on made-up messages, with expected values written out."""

import base64
import datetime

from pyspark.sql import functions as F

from billfold.functions.mime import base64_bytes
from billfold.operators import messages as M

SCHEMA = ("mailbox_id STRING, message_id STRING, internal_date BIGINT, raw STRING, "
          "payload STRUCT<headers: ARRAY<STRUCT<name: STRING, value: STRING>>>")
CARD = "Credit card transaction exceeds alert limit you set"


def _encoded(text):
    return base64.urlsafe_b64encode(text.encode()).decode()


def _frame(spark, messages, headers=None):
    headers = headers or {}
    return spark.createDataFrame(
        [("box", name, day, raw, {"headers": headers.get(name, [])}) for name, day, raw in messages], SCHEMA)


def test_bodies_join_the_text_parts_at_the_top_level(spark):
    parts = ('Subject: Two parts\r\nContent-Type: multipart/mixed; boundary="cut"\r\n\r\npreamble\r\n--cut\r\n'
             "Content-Type: text/plain\r\n\r\nfirst\r\n--cut\r\nContent-Type: application/pdf\r\n\r\nJVBER\r\n--cut\r\n"
             "Content-Type: text/html\r\n\r\n<b>second</b>\r\n--cut--\r\n")
    df = _frame(spark, [
        ("plain", 1, _encoded("Subject: Grüße\r\nContent-Type: text/plain\r\n\r\nHallo\r\nWelt")),
        ("parts", 1, _encoded(parts)),
        ("bare", 1, _encoded("From: a@bank.example\r\n\r\nno subject here")),
        ("broken", 1, "abcde"),
    ])
    got = {r.message_id: (r.decoded, r.subject, r.content_type, r.body) for r in M.decode_messages(df).collect()}
    assert got["plain"] == (True, "Grüße", "text/plain", "Hallo\r\nWelt")
    assert got["parts"] == (True, "Two parts", "multipart/mixed", "first<b>second</b>")
    assert got["bare"] == (True, None, "text/plain", "no subject here")
    assert got["broken"][0] is False and got["broken"][3] is None


def test_the_newest_copy_decides_and_subjects_route(spark):
    df = _frame(spark, [
        ("twice", 1, _encoded("Subject: Weekly digest\r\n\r\nx")),
        ("twice", 2, _encoded(f"Subject: {CARD}\r\n\r\nx")),
        ("sent", 1, _encoded("Subject: Fwd: You sent $1,041.00 to Ann\r\n\r\nx")),
        ("paid", 1, _encoded("Subject: Receipt: Direct Deposit Received\r\n\r\nx")),
        ("near", 1, _encoded(f"Subject: Re: {CARD}\r\n\r\nx")),
    ])
    got = {r.message_id: r.kind for r in M.route_alerts(df).collect()}
    assert got == {"twice": "card", "sent": "transfer", "paid": "deposit", "near": "other"}


def test_receipt_time_is_the_first_received_header_in_utc(spark):
    headers = {
        "west": [{"name": "Received", "value": "by mx; Fri, 19 Jul 2024 18:02:20 -0800 (PST)"},
                 {"name": "Received", "value": "by mx; Sat, 20 Jul 2024 18:02:20 -0800 (PST)"}],
        "unread": [{"name": "Received", "value": "garbage"},
                   {"name": "Received", "value": "by mx; Fri, 19 Jul 2024 18:02:20 -0800 (PST)"}],
        "other": [{"name": "Date", "value": "Fri, 19 Jul 2024 18:02:20 -0800 (PST)"}],
    }
    df = _frame(spark, [(name, 1, _encoded("Subject: x\r\n\r\nx")) for name in [*headers, "none"]], headers)
    got = {r.message_id: r.received_at for r in M.received_times(df).collect()}
    assert got == {"west": datetime.datetime(2024, 7, 20, 2, 2, 20), "unread": None, "other": None, "none": None}


def test_base64_is_read_leniently(spark):
    # Made-up encodings: line breaks, foreign characters and padding variants.
    cases = {"YWJj": b"abc", "YWJjZA==": b"abcd", "YWJjZA=": None, "YWJjZA": None, "YWJj\nZGVm": b"abcdef",
             "YWJj!!": b"abc", "": b"", "YWJjZA===": b"abcd", "-_-_": b"\xfb\xff\xbf"}
    df = spark.createDataFrame([(c,) for c in cases], "t STRING").select("t", base64_bytes(F.col("t")).alias("b"))
    assert {r.t: None if r.b is None else bytes(r.b) for r in df.collect()} == cases


def test_headers_come_from_the_winning_copy(spark):
    # Made-up copies: same text twice, a newer date, and two texts of one date.
    copies = [("same", 1, "text", "a"), ("same", 1, "text", "a"), ("newer", 1, "z", "old"), ("newer", 2, "a", "new"),
              *[("differ", 5, text, text) for text in ("m", "z", "b")], ("differ", 4, "zz", "earlier")]
    df = spark.createDataFrame(
        [("box", m, date, raw, ([("X", header)],)) for m, date, raw, header in copies],
        "mailbox_id string, message_id string, internal_date bigint, raw string, payload struct<headers:array<struct<name:string,value:string>>>",
    )
    found = M.winning_headers(df)
    assert {r.message_id: r.headers[0].value for r in found.collect()} == {"same": "a", "newer": "new", "differ": "z"}
    assert found.count() == 3 and M.winning_headers(df.limit(0)).count() == 0
