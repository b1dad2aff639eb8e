"""Column expressions shared by the operators: parsing of feed text."""

from transitloom.functions.parsing import (
    clock_label,
    decimal_number,
    is_valid_day,
    sequence_number,
    service_seconds,
)

__all__ = ["clock_label", "decimal_number", "is_valid_day", "sequence_number", "service_seconds"]
