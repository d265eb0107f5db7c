"""Column expressions shared by the jobs; all run inside the JVM (no Python UDFs)."""

from logflow.functions.columns import (
    date_or_null,
    digits_as_long,
    field,
    hash_unit,
    null_text,
    split_fields,
    utc_date,
)

__all__ = [
    "date_or_null",
    "digits_as_long",
    "field",
    "hash_unit",
    "null_text",
    "split_fields",
    "utc_date",
]
