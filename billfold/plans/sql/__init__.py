"""Reference SQL (DuckDB dialect) stating what some jobs return, used as tests."""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

# Job name -> the SQL file that states its result.
STATEMENTS = {
    "latest_history_cursor": "newest_history_cursor_per_mailbox.sql",
    "scan_mailbox": "messages_with_inbox_and_bank_labels.sql",
    "repeated_message_deliveries": "repeated_exports.sql",
    "latest_form_responses": "newest_response_per_form.sql",
    "close_review_requests": "unanswered_review_forms.sql",
    "find_review_requests": "review_forms_created_before_2025.sql",
    "transaction_ids": "message_uuid5_ids.sql",
    "bad_feed_records": "unreadable_feed_records.sql",
    "classification_events": "classified_record_events.sql",
    "default_category": "user_category_or_guess.sql",
    "received_times": "first_received_header_times.sql",
    "latest_message": "newest_received_message_per_mailbox.sql",
    "messages_since_cursor": "messages_at_or_after_cursor.sql",
    "find_records": "ledger_rows_named_by_feed.sql",
    "resolve_corrections": "latest_answer_per_review_form.sql",
    "added_messages": "bank_labelled_additions_after_cursor.sql",
    "advance_history_cursor": "history_cursors_to_append.sql",
    "advance_message_cursor": "message_cursors_to_append.sql",
    "manual_transactions": "manual_entry_records.sql",
    "labelled_training_rows": "descriptions_with_model_labels.sql",
    "feedback_accuracy": "kept_guess_shares.sql",
    "apply_category_corrections": "ledger_rows_after_corrections.sql",
    "merged_ledger": "ledger_after_classified_records.sql",
    "conform_transactions": "topic_records_cast_to_ledger_types.sql",
    "review_requests": "review_requests_for_new_email_records.sql",
    "decode_push_notifications": "push_envelope_status.sql",
    "double_logged_transactions": "mail_matches_of_manual_entries.sql",
    "sync_mailbox_copy": "messages_after_change_logs.sql",
    "read_transaction_feed": "topic_records_as_change_rows.sql",
}


def statement(job: str) -> str:
    """The reference SQL text for ``job``."""
    with open(os.path.join(_HERE, STATEMENTS[job]), encoding="utf-8") as fh:
        return fh.read()
