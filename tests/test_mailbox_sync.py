"""Exported mail brought up to date with made-up change logs."""

from billfold.operators import mailbox as MB

MESSAGE = "struct<id string, threadId string, labelIds array<string>>"
HISTORY = (
    f"mailbox_id string, history array<struct<id string, messagesAdded array<struct<message {MESSAGE}>>, "
    f"messagesDeleted array<struct<message {MESSAGE}>>, "
    f"labelsRemoved array<struct<message {MESSAGE}, labelIds array<string>>>>>"
)


def message(id, *labels):
    return (id, "t", list(labels))


def entry(id, added=None, deleted=None, removed=None):
    return (id, added and [(m,) for m in added], deleted and [(m,) for m in deleted], removed)


def test_the_last_change_of_a_message_decides(spark):
    copies = [
        ("m", "plain", ["B", "A"]), ("m", "plain", ["C", "A"]), ("m", "unlabelled", None), ("m", "gone", ["A"]),
        ("m", "trimmed", ["A", "B"]), ("other", "gone", ["A"]),
    ]
    log = [
        entry("9", added=[message("late", "X"), message("gone", "A"), message("back", "old")]),
        # Numbers, not text, order entries: 10 comes after 9.
        entry("10", deleted=[message("gone", "A"), message("back")],
              removed=[(message("trimmed", "B", "A", "B"), ["A"]), (message("gone", "A"), None)]),
        entry("11", added=[message("back", "new", "B"), message(None, "X")]),
        # Two removals of one entry disagree: only what both leave is kept.
        entry("12", added=[message("tied", "A", "B", "C")],
              removed=[(message("tied", "A", "B", "C"), ["A"]), (message("tied", "A", "B", "C"), ["B"])]),
        entry("later", deleted=[message("plain")]), entry(None, deleted=[message("plain")]), None,
    ]
    pages = [("m", log), ("m", log[::-1]), ("m", None), ("other", [])]
    got = MB.synced_messages(
        spark.createDataFrame(copies, "mailbox_id string, message_id string, label_ids array<string>"),
        spark.createDataFrame(pages, HISTORY),
    )
    assert {tuple(r[:2]): tuple(r[2:]) for r in got.collect()} == {
        ("m", "plain"): (["A", "B", "C"], True), ("m", "unlabelled"): ([], True), ("m", "trimmed"): (["B"], True),
        ("other", "gone"): (["A"], True), ("m", "late"): (["X"], False), ("m", "back"): (["B", "new"], False),
        ("m", "tied"): (["C"], False),
    }
    assert got.count() == 7
