"""New guesses for the stored ledger that leave users' categories alone."""

from collections import Counter

from pyspark.sql import functions as F

from billfold.config import CATEGORIES, LEDGER_COLUMNS, LEDGER_DDL, SOURCE_CORRECTION
from billfold.operators import model as MD
from billfold.plans import model as PM

MAIL = "parse_email"


def test_only_guesses_are_replaced(spark):
    texts = [("corner bakery", 0), ("city bus", 6)] * 5
    model = MD.fit_text_model(spark.createDataFrame(texts, "description string, label int"))
    # (id, description, stored guess, stored category, source) -> (chosen, new guess, new category)
    cases = {
        ("guess", "city bus", "Food", "Food", MAIL): (False, "Transportation", "Transportation"),
        ("chosen", "city bus", "Food", "Travel", MAIL): (True, "Transportation", "Travel"),
        ("unguessed", "city bus", None, "Food", MAIL): (True, "Transportation", "Food"),
        ("typed", "city bus", "Food", "Food", "typed in"): (True, "Transportation", "Food"),
        ("unknown source", "corner bakery", "x", "x", None): (True, "Food", "x"),
        ("empty", "corner bakery", "", "", "typed in"): (False, "Food", "Food"),
        ("missing", "corner bakery", None, None, None): (False, "Food", "Food"),
    }
    rows = [(i, None, None, 1.5, None, text, guess, kept, None, source) for i, text, guess, kept, source in cases]
    rows.append(("no text", None, None, None, None, None, None, None, None, MAIL))
    ledger = spark.createDataFrame(rows, LEDGER_DDL)
    out = MD.with_new_guesses(ledger, model)
    got = {r.id: (r.user_chosen, r.category_ml, r.category) for r in out.collect()}
    blank = got.pop("no text")
    assert got == {case[0]: want for case, want in cases.items()}
    assert blank[0] is False and blank[1] == blank[2] in CATEGORIES
    rest = [c for c in LEDGER_COLUMNS if c not in ("category", "category_ml")]
    assert sorted(out.select(rest).collect(), key=str) == sorted(ledger.select(rest).collect(), key=str)


def test_a_second_run_changes_no_category(spark, sf01, scratch):
    first = PM.recategorise_ledger(spark, sf01, out_dir=f"{scratch}/first")
    version = spark.read.parquet(f"{scratch}/first/model_version").first()[0]
    assert version == PM.latest_model_version(f"{scratch}/first/models")
    spark.read.parquet(f"{scratch}/first/ledger").write.parquet(f"{scratch}/ledger.parquet")
    again = PM.recategorise_ledger(spark, scratch, f"{scratch}/first/models", version, f"{scratch}/second")
    assert again.count() == first.count() == spark.read.parquet(f"{sf01}/ledger.parquet").count()
    assert again.where(~F.col("category").eqNullSafe(F.col("old_category"))).isEmpty()
    corrected = spark.read.parquet(f"{scratch}/first/ledger").where(F.col("pipeline_source") == SOURCE_CORRECTION)
    pairs = [(r.category, r.category_ml) for r in corrected.collect()]
    assert sum(a == b for a, b in pairs) > Counter(a for a, _ in pairs).most_common(1)[0][1]
