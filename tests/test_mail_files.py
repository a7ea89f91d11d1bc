"""Mail files read as message rows; all messages here are made up."""

import os

from billfold.operators import messages as M

ALERT = (
    "Received: by mx;\r\n Fri, 19 Jul 2024 18:02:20 -0800 (PST)\r\nSubject: Credit card transaction exceeds alert limit you set\r\n"
    "Content-Type: text/plain\r\n\r\nAmount: *$5.00*\r\nDate: *March 07, 2024*\r\nWhere: *CAFÉ*\r\n"
).encode()
QUOTED = b"Subject: quoted\nContent-Type: text/plain\n\nFrom here on\n>From there\nnot >From\n"
LATIN = "Subject: caf\xe9\nContent-Type: text/plain\n\nx\n".encode("latin-1")


def put(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)


def test_decoding_reads_no_headers_beside_the_raw_text(spark, scratch):
    schema = "mailbox_id string, message_id string, raw string, internal_date long, payload struct<headers: array<struct<name: string, value: string>>>"
    spark.createDataFrame([("b", "m", "QQ==", 1, ([("Subject", "s")],))], schema).write.parquet(f"{scratch}/rows")
    decoded = M.decode_messages(spark.read.parquet(f"{scratch}/rows"))
    assert "headers" not in decoded._jdf.queryExecution().executedPlan().toString()
    assert decoded.count() == 1
