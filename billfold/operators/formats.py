"""Bank alert formats as data: which subjects they have and where their fields stand.

A field is read by patterns that are tried in order.  A pattern is a list of regular
expressions: each but the last skips to the end of its first match, and the last gives its
first group.  Skipping step by step takes time in proportion to the text, where one
expression with several lazy wildcards would backtrack over a long body that almost matches.

A new kind of alert needs a new row in a table of formats (see :func:`read_formats`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.functions.dates import long_date

Pattern = list[str]

FORMATS_DDL = (
    "position INT, name STRING, subject_equals STRING, subject_contains STRING, transaction_type STRING, "
    "amount ARRAY<ARRAY<STRING>>, transaction_date ARRAY<ARRAY<STRING>>, description ARRAY<ARRAY<STRING>>, "
    "description_prefix STRING"
)


@dataclass(frozen=True)
class AlertFormat:
    """One kind of alert.  Without patterns for the date, it is the UTC day of receipt."""

    name: str
    transaction_type: str
    amount: list[Pattern]
    description: list[Pattern]
    transaction_date: list[Pattern] | None = None
    subject_equals: str | None = None
    subject_contains: str | None = None
    description_prefix: str | None = None

    def __post_init__(self):
        if (self.subject_equals is None) == (self.subject_contains is None):
            raise ValueError(f"format {self.name!r} needs one subject rule: equals a text, or contains a pattern")

    def has_subject(self, subject: Column) -> Column:
        if self.subject_equals is not None:
            return subject == F.lit(self.subject_equals)
        return subject.rlike(self.subject_contains)


# Parts of the patterns.  ``(?s)`` lets ``.`` cross line breaks, ``(?U)`` gives ``\d``,
# ``\w`` and ``\s`` their Unicode meaning.
AMOUNT = r"([\d,]+\.\d{2})"
DATE = r"(\w+\s\d{2},\s\d{4})"

CARD = AlertFormat(
    name="card",
    subject_equals="Credit card transaction exceeds alert limit you set",
    transaction_type="credit",
    amount=[[rf"(?sU)Amount:.*?\*\${AMOUNT}\*"], [rf"(?sU)Amount:.*?<b>\${AMOUNT}</b>"]],
    transaction_date=[[rf"(?sU)Date:.*?\*{DATE}\*"], [rf"(?sU)Date:.*?<b>{DATE}</b>"]],
    description=[[r"(?sU)Where:\s*\*(.*?)\*"], ["Where:", "<b>", r"(?sU)^(.*?)</b>"]],
)
TRANSFER = AlertFormat(
    name="transfer",
    subject_contains=r"(?U)You sent \$[\d,]+\.\d{2} to ",
    transaction_type="credit",
    amount=[[rf"(?sU)You sent \${AMOUNT} to .+?[\s]*</td>"]],
    description=[["Your message", "<b>", r"(?sU)^\s*(.+?)\s*</b>"]],
)
DEPOSIT = AlertFormat(
    name="deposit",
    subject_equals="Receipt: Direct Deposit Received",
    transaction_type="debit",
    amount=[["Amount:", "<td", r"(?sU)>\s*\$\s*</td>\s*<td", rf"(?sU)>\s*{AMOUNT}\s*</td>"]],
    transaction_date=[["On:", "<td", rf"(?sU)>\s*{DATE}\s*</td>"]],
    description=[["From:", "<td", ">", r"(?sU)^\s*(.+?)\s*</td>"]],
    description_prefix="Sender: ",
)
# Whom a transfer went to, which only the report of transfers asks for.
TRANSFER_RECIPIENT: list[Pattern] = [[rf"(?sU)You sent \${AMOUNT} to ", r"(?sU)^(.+?)[\s]*</td>"]]

ALERTS = (CARD, TRANSFER, DEPOSIT)
WITH_FORWARDED = (
    *ALERTS,
    replace(CARD, name="forwarded card", subject_equals=f"Fwd: {CARD.subject_equals}"),
    replace(DEPOSIT, name="forwarded deposit", subject_equals=f"Fwd: {DEPOSIT.subject_equals}"),
)


def write_formats(spark: SparkSession, formats: Sequence[AlertFormat] = WITH_FORWARDED) -> DataFrame:
    """The formats as a table to keep and add rows to."""
    fields = [name.split()[0] for name in FORMATS_DDL.split(", ")[1:]]
    rows = [(i, *(asdict(f)[name] for name in fields)) for i, f in enumerate(formats)]
    return spark.createDataFrame(rows, FORMATS_DDL)


def read_formats(table: DataFrame) -> list[AlertFormat]:
    """The formats of a table in the order of ``position``; a table of settings, read to the driver."""
    rows = table.orderBy("position", "name").drop("position").collect()
    return [AlertFormat(**row.asDict(recursive=True)) for row in rows]


def first_group(text: Column, pattern: str) -> Column:
    """The first group of the first match of ``pattern``; null when nothing matches.

    An empty group on a hit stays ``''``.  The long text is scanned once by
    ``regexp_substr``; the group is then taken from the short matched text.
    """
    return F.regexp_extract(F.regexp_substr(text, F.lit(pattern)), pattern, 1)


def field(text: Column, patterns: list[Pattern]) -> Column:
    """What the first pattern that matches gives; null if none does.

    Every step names the text before it once, so a chain searches each stretch once.
    """

    def captured(pattern: Pattern) -> Column:
        rest = text
        for skipped in pattern[:-1]:
            rest = F.get(F.split(rest, skipped, 2), 1)
        return first_group(rest, pattern[-1])

    return F.coalesce(*map(captured, patterns))


def amount_digits(body: Column, patterns: list[Pattern]) -> Column:
    """The matched amount without thousands separators."""
    return F.regexp_replace(field(body, patterns), ",", "")


def format_of(subject: Column, formats: Sequence[AlertFormat]) -> Column:
    """The name of the first format whose rule the subject meets, else ``other``."""
    names = [F.when(f.has_subject(subject), F.lit(f.name)) for f in formats]
    return F.coalesce(*names, F.lit("other"))


def by_format(
    name: Column,
    formats: Sequence[AlertFormat],
    value: Callable[[AlertFormat], object],
    column: Callable[..., Column],
) -> Column:
    """``column(value(format))`` for the format named; formats of equal value share one expression."""
    alike: dict[str, tuple[object, list[str]]] = {}
    for f in formats:
        alike.setdefault(repr(value(f)), (value(f), []))[1].append(f.name)
    chosen = None
    for given, names in alike.values():
        condition = name.isin(names)
        chosen = F.when(condition, column(given)) if chosen is None else chosen.when(condition, column(given))
    return F.lit(None).cast("string") if chosen is None else chosen


def extracted_fields(
    name: Column, body: Column, received_at: Column, formats: Sequence[AlertFormat]
) -> dict[str, Column]:
    """``amount_text``, ``transaction_date`` and ``description`` of a body by its format."""
    prefixed = by_format(
        name, formats, lambda f: (f.description, f.description_prefix or ""),
        lambda given: F.concat(F.lit(given[1]), field(body, given[0])),
    )
    return {
        "amount_text": by_format(name, formats, lambda f: f.amount, lambda given: amount_digits(body, given)),
        "transaction_date": by_format(
            name, formats, lambda f: f.transaction_date,
            lambda given: long_date(received_at) if given is None else field(body, given),
        ),
        "description": prefixed,
    }
