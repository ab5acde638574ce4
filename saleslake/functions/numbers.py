"""Parsing of numbers written as text: plain, Brazilian-formatted and integer ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# "1.234,56" or "12,5": comma decimal mark, dots only as thousands separators.
BR_DECIMAL = r"^[+-]?(\d{1,3}(\.\d{3})+|\d+),\d+$"
# "61.55", "-3", "1e3": plain numeric text.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_amount(s: Column) -> Column:
    """Money amount as decimal(18,2): plain numeric text or Brazilian format; else null."""
    br = F.regexp_replace(F.regexp_replace(s, r"\.", ""), ",", ".")
    return (
        F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(MONEY))
        .when(s.rlike(BR_DECIMAL), br.try_cast(MONEY))
    )


def is_digits(s: Column) -> Column:
    """Whether a string is one or more ASCII digits (character test, no regular expression)."""
    return (F.length(s) > 0) & (F.length(F.translate(s, "0123456789", "")) == 0)


def parse_digits(s: Column, dtype: str = "bigint") -> Column:
    """Integer from a string of digits (null for anything else or on overflow)."""
    return F.when(is_digits(s), s.try_cast(dtype))
