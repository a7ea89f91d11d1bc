"""Topic records read into change rows, compared with Python's json module."""

import datetime
import json
import re
import uuid

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from billfold.functions.ids import uuid5_dns
from billfold.sources import feed as FD

KEYS = FD.CHANGE_KEYS


def model_read(value):
    if value is None:
        return "null value", None
    try:
        obj = json.loads(value)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if not isinstance(obj.get("id"), str):
        return "no id", None
    row = {}
    for k in KEYS:
        v = obj.get(k)
        if k == "amount":
            if isinstance(v, str):
                row["amount_text"] = v
            elif isinstance(v, (int, float)) and not isinstance(v, bool):
                m = re.search(r'[{,]\s*"amount"\s*:\s*(-?[0-9.eE+-]+)', value)
                row["amount_text"] = m.group(1)
            else:
                row["amount_text"] = None
        else:
            row[k] = v if (v is None or isinstance(v, str)) else json.dumps(v)
    row["present"] = sorted(k for k in obj if k in KEYS)
    return None, row


def _feed(spark, folder):
    return spark.read.parquet(f"{folder}/transaction_feed.parquet").select("seq", "topic", "value")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_read_feed_matches_json_model(spark, data_root, scale):
    feed = _feed(spark, f"{data_root}/{scale}")
    values = {r.seq: r.value for r in feed.collect()}
    good = {r.seq: r.asDict() for r in FD.read_transaction_feed(feed).collect()}
    bad = {r.seq: r.reason for r in FD.bad_feed_records(feed).collect()}
    assert set(good) | set(bad) == set(values) and not set(good) & set(bad)
    for seq, value in values.items():
        reason, row = model_read(value)
        if reason:
            assert bad[seq] == reason, value
            continue
        got = good[seq]
        for k in KEYS:
            if k == "amount":
                assert got["amount_text"] == row["amount_text"], value
            elif row[k] is None or isinstance(json.loads(value).get(k), str):
                assert got[k] == row[k], (k, value)
        assert got["present"] == row["present"]


def test_conform_rules(spark):
    # Made-up records covering each accepted and rejected text form.
    rows = [
        (1, "transactions", '{"id": "a", "amount": "1,200.00", "transaction_date": "March 5, 2024", "updated_at": "2024-03-05 10:00:00"}'),
        (2, "transactions", '{"id": "b", "amount": "$5.00", "transaction_date": "2024-02-30"}'),
        (3, "transactions", '{"id": "c", "amount": 12345678.5, "transaction_date": "03/05/2024"}'),
        (4, "transactions", '{"id": "d", "amount": "12.50", "transaction_date": "2024-03-05", "updated_at": "yesterday"}'),
        (5, "transactions", '{"id": "e", "amount": null, "transaction_date": "March 05, 2024"}'),
    ]
    feed = spark.createDataFrame(rows, "seq BIGINT, topic STRING, value STRING")
    got = {r.seq: r for r in FD.conform_transactions(feed).collect()}
    assert got[1].amount == 1200.0 and got[1].transaction_date == datetime.datetime(2024, 3, 5)
    assert got[1].updated_at == datetime.datetime(2024, 3, 5, 10) and got[1].reject_reason is None
    assert got[2].amount is None and got[2].reject_reason == "bad amount"
    assert got[3].amount == 12345678.5 and got[3].reject_reason == "bad date"
    assert got[4].reject_reason == "bad time"
    assert got[5].amount is None and got[5].reject_reason is None
    assert got[5].transaction_date == datetime.datetime(2024, 3, 5)


@settings(max_examples=30, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(names=st.lists(st.text(min_size=0, max_size=20), min_size=1, max_size=20))
def test_uuid5_matches_standard_library(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name STRING")
    got = [r.u for r in df.select(uuid5_dns(F.col("name")).alias("u")).collect()]
    assert got == [str(uuid.uuid5(uuid.NAMESPACE_DNS, n)) for n in names]


def test_topic_reader_files_and_missing_kafka(spark, sf01):
    from billfold.sources.topics import KAFKA_MISSING, read_topic

    path = f"{sf01}/transaction_feed.parquet"
    assert read_topic(spark, path).count() == spark.read.parquet(path).count()
    with pytest.raises(RuntimeError, match="Kafka source is not on"):
        read_topic(spark, {"kafka.bootstrap.servers": "localhost:1", "subscribe": "transactions"})
    assert "spark-sql-kafka" in KAFKA_MISSING
