"""Column expressions shared by the readers, reports and taggers."""

from bidlens.functions.text import (
    is_blank,
    lenient_double,
    lenient_int,
    not_blank,
    number_or_zero,
    utf16_length,
)

__all__ = [
    "is_blank",
    "lenient_double",
    "lenient_int",
    "not_blank",
    "number_or_zero",
    "utf16_length",
]
