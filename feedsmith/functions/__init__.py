"""Column expressions shared by the operators."""

from feedsmith.functions.scalars import (
    double_text,
    labelled_text,
    null_flag,
    parse_int32_exact,
    parse_number,
    range_label,
    round_half_even,
    truncate_to_int,
)

__all__ = [
    "double_text",
    "labelled_text",
    "null_flag",
    "parse_int32_exact",
    "parse_number",
    "range_label",
    "round_half_even",
    "truncate_to_int",
]
