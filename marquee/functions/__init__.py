"""Column expressions used across the library; each returns a ``Column``."""

from marquee.functions.buckets import decade_floor, decade_label, decade_trunc
from marquee.functions.numeric import (
    exact_mean,
    nan_to_null,
    rounded_mean,
    rounded_ratio,
    text_to_count,
    text_to_number,
    trunc_int,
)
from marquee.functions.text import WHITESPACE, first_item, non_empty, split_words

__all__ = [
    "WHITESPACE",
    "decade_floor",
    "decade_label",
    "decade_trunc",
    "exact_mean",
    "first_item",
    "nan_to_null",
    "non_empty",
    "rounded_mean",
    "rounded_ratio",
    "split_words",
    "text_to_count",
    "text_to_number",
    "trunc_int",
]
