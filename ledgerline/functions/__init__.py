"""Column expressions shared by the jobs; all are built-in Spark functions."""

from ledgerline.functions.columns import (
    at_midnight,
    blank_to_empty,
    elapsed_hours,
    filename_date,
    full_name,
    is_open,
    ntz,
    shift_seconds,
)

__all__ = [
    "at_midnight",
    "blank_to_empty",
    "elapsed_hours",
    "filename_date",
    "full_name",
    "is_open",
    "ntz",
    "shift_seconds",
]
