"""Literal extraction cases, built here as made-up alert messages."""

import base64

import pytest
from pyspark.sql import functions as F

from billfold.operators import formats
from billfold.operators import messages as M
from billfold.operators.formats import field
from billfold.plans import mail

CARD = "Credit card transaction exceeds alert limit you set"
DEPOSIT = "Receipt: Direct Deposit Received"
RECEIVED = "by mx; Fri, 19 Jul 2024 18:02:20 -0800 (PST)"


def _message(subject, body, content_type="text/plain"):
    head = "" if subject is None else f"Subject: {subject}\r\n"
    text = f"From: alerts@bank.example\r\n{head}Content-Type: {content_type}; charset=\"UTF-8\"\r\n\r\n{body}"
    return base64.urlsafe_b64encode(text.encode("utf-8")).decode()


def _rows():
    # All messages below are made up for the test.
    cases = {
        "empty-merchant": (CARD, "Amount: *$5.00*\r\nDate: *March 07, 2024*\r\nWhere: **\r\n"),
        "star-merchant": (CARD, "Amount: *$1,234.50*\r\nDate: *March 07, 2024*\r\nWhere: *SQ *CAFE*\r\n"),
        "one-digit-day": (CARD, "Amount: *$5.00*\r\nDate: *March 7, 2024*\r\nWhere: *SHOP*\r\n"),
        "html-fallback": (CARD, "<td>Amount:</td><td><b>$12.00</b></td><td>Date:</td><td><b>June 01, 2024</b></td>"
                                "<td>Where:</td><td><b>BIG  STORE</b></td>"),
        "fwd-card": ("Fwd: " + CARD, "Amount: *$5.00*\r\nDate: *March 07, 2024*\r\nWhere: *SHOP*\r\n"),
        "fwd-transfer": ("Fwd: You sent $41.00 to Ann", "<td>You sent $41.00 to Ann </td><td>Your message</td>"
                                                     "<td><b> RENT SHARE </b></td>"),
        "no-memo": ("You sent $1.00 to Bo", "<td>You sent $1.00 to Bo</td>"),
        "deposit": (DEPOSIT, "<tr><td>Amount:</td><td class=\"a\">$</td><td class=\"b\">3,090.51</td></tr>"
                             "<tr><td>On:</td><td>March 19, 2024</td></tr><tr><td>From:</td><td> ACME PAYROLL </td></tr>"),
        "deposit-no-amount": (DEPOSIT, "<tr><td>On:</td><td>March 19, 2024</td></tr>" + "<td>x</td>" * 3000
                                       + "<tr><td>From:</td><td>ACME</td></tr>"),
        "no-subject": (None, "Amount: *$5.00*"),
        "unrelated": ("Your weekly digest", "Amount: *$5.00*"),
    }
    rows = []
    for mid, (subject, body) in cases.items():
        ctype = "text/html" if "<td" in body else "text/plain"
        headers = [{"name": "Received", "value": RECEIVED}, {"name": "Received", "value": "garbage"}]
        if mid == "no-memo":
            headers = [{"name": "Received", "value": "by mx; Tue, 23 Jul 2024 18:00:45 +0000 (UTC)"}]
        rows.append(("box", mid, 1, _message(subject, body, ctype), {"headers": headers}))
    return rows


MAIL = (
    "mailbox_id STRING, message_id STRING, internal_date BIGINT, raw STRING, "
    "payload STRUCT<headers: ARRAY<STRUCT<name: STRING, value: STRING>>>"
)


def test_literal_cases(spark):
    df = spark.createDataFrame(_rows(), MAIL)
    tx = {r.message_id: r for r in M.extract_transactions(df, F.lit("2024-02-01")).collect()}
    rej = {r.message_id: r.reason for r in M.rejected_messages(df).collect()}
    assert set(tx) == {"empty-merchant", "star-merchant", "html-fallback", "fwd-transfer", "deposit"}
    assert set(rej) == {"one-digit-day", "no-memo", "deposit-no-amount", "no-subject"}
    assert tx["deposit"].amount == 3090.51 and tx["deposit"].transaction_date == "March 19, 2024"
    assert tx["html-fallback"].amount == 12.0 and tx["fwd-transfer"].amount == 41.0
    assert tx["empty-merchant"].description == ""
    assert tx["star-merchant"].description == "SQ " and tx["star-merchant"].amount == 1234.5
    assert tx["html-fallback"].description == "BIG  STORE"
    assert tx["fwd-transfer"].description == "RENT SHARE"
    assert tx["fwd-transfer"].transaction_date == "July 20, 2024"
    assert tx["deposit"].description == "Sender: ACME PAYROLL" and tx["deposit"].transaction_type == "debit"
    assert rej["one-digit-day"] == "missing field"
    assert rej["no-memo"] == "missing field"
    assert rej["deposit-no-amount"] == "missing field"
    assert rej["no-subject"] == "no subject"
    assert "fwd-card" not in tx and "fwd-card" not in rej
    assert "unrelated" not in tx and "unrelated" not in rej


def test_deposit_cells(spark):
    # Made-up deposit fragments with near misses: body, then amount, date and sender.
    cases = [
        ("Amount:<td>$</td><td>x</td><td>1.00</td>", "1.00", None, None),
        ("Amount:<td>foo</td><td> $ </td> <td a>  12,345.00 </td>", "12,345.00", None, None),
        ("<td>$</td>Amount:<td>1.00</td>", None, None, None),
        ("<tr><td>Amount:</td>" + '<td class="c">x</td>' * 300 + "<td>$</td><td>9.99</td>", "9.99", None, None),
        ("From:<td>  A  B </td>", None, None, "A  B"),
        ("From:<td>", None, None, None),
        ("From: <td class='x'>\n Ann \n</td><td>Bo</td>", None, None, "Ann"),
        ("On:<td>x</td><td>March 07, 2024</td>", None, "March 07, 2024", None),
        ("On:<td>March 7, 2024</td>", None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "body STRING")
    got = df.select(
        "body",
        field(F.col("body"), formats.DEPOSIT.amount).alias("a"),
        field(F.col("body"), formats.DEPOSIT.transaction_date).alias("d"),
        field(F.col("body"), formats.DEPOSIT.description).alias("s"),
    ).collect()
    assert [tuple(r) for r in got] == cases


def test_bold_text_after_a_label(spark):
    # Made-up fragments: body, merchant, memo.
    cases = [
        ("Where:<b></b>", "", None), ("Where: x <b> A </b><b>B</b>", " A ", None), ("Where:<b>", None, None),
        ("Your message <b>  memo  </b>", None, "memo"), ("Your message<b>\n x \n</b>", None, "x"),
        ("<b>a</b>Your message<b>b</b>", None, "b"), ("Your message<b>" + "x" * 5000, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "body STRING")
    got = df.select("body", field(F.col("body"), formats.CARD.description[1:]).alias("w"),
                    field(F.col("body"), formats.TRANSFER.description).alias("m")).collect()
    assert [tuple(r) for r in got] == cases


def test_a_new_format_is_a_new_row(spark, scratch):
    # A made-up alert of another bank: no code knows it.
    body = "Charged EUR 17.20 at <i>Kiosk</i> on 2024-05-06."
    more = ("box", "other-bank", 1, _message("Card used abroad (no. 7)", body), {"headers": []})
    lacking = ("box", "other-bank-cut", 1, _message("Card used abroad (no. 8)", "Charged EUR 3.00"), {"headers": []})
    spark.createDataFrame([*_rows(), more, lacking], MAIL).write.parquet(f"{scratch}/mail_messages.parquet")
    known = formats.write_formats(spark)
    assert formats.read_formats(known) == list(formats.WITH_FORWARDED)
    abroad = formats.AlertFormat(
        name="abroad", subject_contains="^Card used abroad", transaction_type="credit",
        amount=[["no such text", "(x)"], [r"EUR ([\d.]+)"]], transaction_date=[[" on ", r"^([\d-]{10})"]],
        description=[["<i>", "^(.*?)</i>"]], description_prefix="Abroad: ",
    )
    table = known.unionByName(formats.write_formats(spark, [abroad]).withColumn("position", F.lit(99)))

    before = {tuple(r) for r in mail.extract_by_alert_formats(spark, scratch).collect()}
    got = mail.extract_by_alert_formats(spark, scratch, formats=table, out_dir=f"{scratch}/out").collect()
    (new,) = [r for r in got if r.format == "abroad"]
    assert (new.message_id, new.amount, new.transaction_date, new.description, new.transaction_type) == (
        "other-bank", 17.2, "2024-05-06", "Abroad: Kiosk", "credit")
    assert {tuple(r) for r in got if r.format != "abroad"} == before
    assert {r.message_id: r.format for r in got}["fwd-card"] == "forwarded card"
    assert {tuple(r)[1:] for r in got if r.format in ("card", "transfer", "deposit")} == {
        tuple(r) for r in M.extract_transactions(spark.createDataFrame(_rows(), MAIL), F.lit("2024-02-01 00:00:00")).collect()}
    missing = {(r.format, r.message_id, r.reason) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert missing == {("card", "one-digit-day", "missing field"), ("transfer", "no-memo", "missing field"),
                       ("deposit", "deposit-no-amount", "missing field"), ("abroad", "other-bank-cut", "missing field")}


def test_a_format_needs_one_subject_rule():
    for rules in ({}, {"subject_equals": "a", "subject_contains": "b"}):
        with pytest.raises(ValueError, match="one subject rule"):
            formats.AlertFormat(name="x", transaction_type="credit", amount=[], description=[], **rules)
