"""Column expressions used by the operators."""

from cohortline.functions.columns import (
    attribute_name,
    delivery_name,
    format_epoch_ms,
    header_file_name,
    is_like,
    manifest_file_name,
    parse_window,
    previous_day,
    shard_plan,
    vote_name,
    window_end,
    window_start,
)

__all__ = [
    "attribute_name", "delivery_name", "format_epoch_ms", "header_file_name", "is_like",
    "manifest_file_name", "parse_window", "previous_day", "shard_plan", "vote_name",
    "window_end", "window_start",
]
