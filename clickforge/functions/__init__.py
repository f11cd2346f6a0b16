"""Pure column functions used by the feature stages and the reports."""

from clickforge.functions.columns import (
    NULL_TEXT,
    category_text,
    cross_text,
    empty_to_null,
    hour_start,
    is_binary_label,
    known_category,
    log_plus_one,
    missing_number,
    present_number,
    presence_flag,
)

__all__ = [
    "NULL_TEXT",
    "category_text",
    "cross_text",
    "empty_to_null",
    "hour_start",
    "is_binary_label",
    "known_category",
    "log_plus_one",
    "missing_number",
    "present_number",
    "presence_flag",
]
