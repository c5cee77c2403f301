"""Column-level building blocks: parsers, text forms and fingerprints."""

from loadgate.functions.fingerprint import encode_field, plain_row_sha2, row_sha2
from loadgate.functions.parse import (
    date_from_text,
    date_parseable,
    json_parseable,
    strftime_matches,
    strftime_regex,
    timestamp_from_text,
    timestamp_ntz_from_text,
)
from loadgate.functions.text import double_to_text, value_text

__all__ = [
    "date_from_text",
    "date_parseable",
    "double_to_text",
    "encode_field",
    "json_parseable",
    "plain_row_sha2",
    "row_sha2",
    "strftime_matches",
    "strftime_regex",
    "timestamp_from_text",
    "timestamp_ntz_from_text",
    "value_text",
]
