"""Column expressions used inside the jobs; all run in the JVM."""

from billfold.functions.ids import uuid5_dns
from billfold.functions.mime import with_decoded_message, first_received_at
from billfold.functions.dates import long_date, parse_long_date, parse_transaction_date
from billfold.functions.text import normalise_tokens
from billfold.functions.money import prompt_amount

__all__ = [
    "uuid5_dns",
    "with_decoded_message",
    "first_received_at",
    "long_date",
    "parse_long_date",
    "parse_transaction_date",
    "normalise_tokens",
    "prompt_amount",
]
