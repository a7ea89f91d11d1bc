"""Keyed merges agree with applying the changes one by one to a dict."""

import datetime

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from billfold.config import LEDGER_COLUMNS, LEDGER_DDL
from billfold.operators import merge

VALUE_COLUMNS = [c for c in LEDGER_COLUMNS if c != "id"]
CHANGE_DDL = LEDGER_DDL + ", seq BIGINT, present ARRAY<STRING>"


def dict_model(ledger_rows, changes, mode_of):
    table = {r["id"]: dict(r) for r in ledger_rows}
    statuses = {}
    for ch in sorted(changes, key=lambda c: c["seq"]):
        mode = mode_of(ch)
        known = ch["id"] in table
        if mode == "insert":
            if known:
                statuses[ch["seq"]] = "failed to insert duplicate record"
                continue
            statuses[ch["seq"]] = "inserted"
        elif mode == "upsert":
            statuses[ch["seq"]] = "updated" if known else "inserted"
        else:
            statuses[ch["seq"]] = "updated"
        row = table.setdefault(ch["id"], {c: None for c in LEDGER_COLUMNS} | {"id": ch["id"]})
        for c in ch["present"]:
            if c != "id":
                row[c] = ch[c]
    return statuses, table


def _ledger_row(i, cat):
    return {
        "id": f"id{i}", "message_id": f"m{i}", "transaction_type": "credit", "amount": float(i),
        "transaction_date": datetime.datetime(2024, 1, 1 + i), "description": f"D{i}", "category_ml": "Food",
        "category": cat, "updated_at": datetime.datetime(2024, 2, 1), "pipeline_source": "parse_email",
    }


change_st = st.fixed_dictionaries({
    "id": st.sampled_from(["id0", "id1", "id2", "id3", "id4"]),
    "category": st.one_of(st.none(), st.sampled_from(["Food", "Travel", ""])),
    "amount": st.one_of(st.none(), st.floats(0, 100, allow_nan=False)),
    "pipeline_source": st.one_of(st.none(), st.sampled_from(["parse_email", "log_transaction_form_submission"])),
    "present": st.lists(st.sampled_from(["category", "amount", "pipeline_source", "description"]), unique=True),
})


def _run(spark, ledger_rows, changes, mode):
    ledger = spark.createDataFrame([tuple(r[c] for c in LEDGER_COLUMNS) for r in ledger_rows], LEDGER_DDL)
    rows = []
    for ch in changes:
        full = {c: None for c in LEDGER_COLUMNS} | ch
        full["present"] = sorted(set(ch["present"]) | {"id"})
        rows.append(tuple(full[c] for c in LEDGER_COLUMNS) + (ch["seq"], full["present"]))
    ch_df = spark.createDataFrame(rows, CHANGE_DDL)
    if mode == "source":
        return merge.apply_changes(ledger, ch_df)
    return merge.apply_changes(ledger, ch_df, F.lit(mode))


@settings(max_examples=15, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])
@given(changes=st.lists(change_st, max_size=12), mode=st.sampled_from(["insert", "upsert", "update", "source"]))
def test_merge_matches_row_by_row_model(spark, changes, mode):
    ledger_rows = [_ledger_row(0, "Food"), _ledger_row(1, None)]
    for i, ch in enumerate(changes):
        ch["seq"] = 100 - 3 * i  # arrival order differs from list order
        ch["description"] = "X"
        for c in ("category", "amount", "pipeline_source", "description"):
            if c not in ch["present"]:
                ch[c] = None  # an absent key reads as null
    outcomes, merged = _run(spark, ledger_rows, changes, mode)

    def mode_of(ch):
        if mode != "source":
            return mode
        return "insert" if ch["pipeline_source"] == "parse_email" else "upsert"

    model_status, model_table = dict_model(ledger_rows, [dict(c, present=sorted(set(c["present"]))) for c in changes], mode_of)
    got_status = {r.seq: r.status for r in outcomes.collect()}
    assert got_status == model_status
    got_table = {r.id: r.asDict() for r in merged.collect()}
    assert got_table == model_table
