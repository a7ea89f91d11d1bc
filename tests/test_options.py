"""Optional decoding modes, training files and the monthly spending report."""

import base64
import datetime
import decimal
import email
from email.charset import QP, Charset
from email.mime.multipart import MIMEMultipart
from email.mime.text import MIMEText

from pyspark.sql import functions as F

from billfold.functions.mime import first_received_at, with_decoded_message
from billfold.operators import merge
from billfold.operators import model as MD
from billfold.plans import ledger as L
from billfold.sources.training import read_training_csv


def _raw(msg):
    return base64.urlsafe_b64encode(msg.as_bytes()).decode()


def test_transfer_encodings_decode_like_email_package(spark):
    # Made-up alert bodies in each transfer encoding.
    outer = MIMEMultipart()
    outer["Subject"] = "Credit card transaction exceeds alert limit you set"
    qp_charset = Charset("utf-8")
    qp_charset.body_encoding = QP
    qp = MIMEText("Amount: *$1,234.56*\nWhere: *CAFÉ = PONT*\n" + "x" * 90, "plain", qp_charset)
    b64 = MIMEText("<b>Ñandú</b> 100%+ sure", "html", "utf-8")
    outer.attach(qp)
    outer.attach(b64)
    single = MIMEText("Date: *March 07, 2024*", "plain", "utf-8")
    df = spark.createDataFrame([(_raw(outer),), (_raw(single),)], "raw STRING")
    got = [r.body for r in with_decoded_message(df, "raw", transfer=True).collect()]
    want_multi = "".join(p.get_payload(decode=True).decode("utf-8") for p in outer.get_payload())
    assert got[0] == want_multi
    assert got[1] == single.get_payload(decode=True).decode("utf-8")
    plain = [r.body for r in with_decoded_message(df, "raw").collect()]
    assert plain[0] != got[0] and "=C3=89" in plain[0]


def test_lenient_receipt_dates(spark):
    rows = [
        ([("Received", "by x; Tue, 23 Jul 2024 18:00:45 +0000 (UTC)")],),
        ([("Received", "by x; Tue, 3 Dec 2024 14:46:52 -0800")],),
        ([("Received", "by x; Fri, 19 Jul 2024 18:02:20 -0800 (PST)")],),
    ]
    df = spark.createDataFrame(rows, "headers ARRAY<STRUCT<name: STRING, value: STRING>>")
    strict = [r.t for r in df.select(first_received_at(F.col("headers")).alias("t")).collect()]
    lenient = [r.t for r in df.select(first_received_at(F.col("headers"), strict=False).alias("t")).collect()]
    assert strict == [None, None, datetime.datetime(2024, 7, 20, 2, 2, 20)]
    assert lenient == [datetime.datetime(2024, 7, 23, 18, 0, 45), datetime.datetime(2024, 12, 3, 22, 46, 52),
                       datetime.datetime(2024, 7, 20, 2, 2, 20)]


def _blank_as_null(rows):
    return sorted((tuple(None if v == "" else v for v in r) for r in rows), key=repr)


def test_training_csv_round_trip(spark, sf01, scratch):
    rows = spark.read.parquet(f"{sf01}/labelled_descriptions.parquet")
    rows.write.csv(f"{scratch}/names", header=True, escape='"')
    back = read_training_csv(spark, f"{scratch}/names")
    # CSV keeps no difference between an empty field and a missing one.
    assert _blank_as_null(back.collect()) == _blank_as_null(rows.collect())
    numeric = rows.select("description", MD.label_of(F.col("category")).alias("category_num"))
    numeric.write.csv(f"{scratch}/numbers", header=True, escape='"')
    names = read_training_csv(spark, f"{scratch}/numbers", numeric_labels=True)
    good, _ = MD.labelled_rows(names, "description", "category")
    want, _ = MD.labelled_rows(rows, "description", "category")
    assert _blank_as_null(good.collect()) == _blank_as_null(want.collect())


def test_monthly_category_spend(spark, sf01):
    _, merged = merge.apply_changes(L._ledger(spark, sf01), L._changes(spark, sf01))
    want = {}
    for r in merged.collect():
        month = r.transaction_date.replace(day=1, hour=0, minute=0, second=0) if r.transaction_date else None
        k = (month, r.category, r.transaction_type)
        n, total = want.get(k, (0, None))
        if r.amount is not None:
            cents = decimal.Decimal(str(r.amount)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
            total = cents if total is None else total + cents
        want[k] = (n + 1, total)
    got = {(r.month, r.category, r.transaction_type): (r.transactions, r.total)
           for r in L.monthly_category_spend(spark, sf01).collect()}
    assert got == want
