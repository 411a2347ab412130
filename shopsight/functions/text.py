"""Text helpers used by the order and sales operators.

All of them are built-in column expressions, so they run in the JVM and stay
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nine asterisks replace everything after the first four characters of a
# phone number, whatever its length.
PHONE_KEEP = 4
PHONE_MASK = "*********"

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_phone(tel: str | Column) -> Column:
    """First four characters plus nine '*'; NULL stays NULL."""
    tel = _col(tel)
    return F.concat(F.substring(tel, 1, PHONE_KEEP), F.lit(PHONE_MASK))


def plain_decimal(text: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Decimal value of plain decimal text; NULL for anything else ('', '12,50')."""
    text = _col(text)
    return F.when(text.rlike(PLAIN_DECIMAL),
                  text.try_cast(f"decimal({precision},{scale})"))


def text_before_space(text: str | Column) -> Column:
    """The text before the first space, or NULL when there is no space."""
    text = _col(text)
    return F.when(F.instr(text, " ") > 0, F.substring_index(text, " ", 1))


def hour_after_space(text: str | Column) -> Column:
    """The text after the first space up to the next colon or the end."""
    text = _col(text)
    space = F.instr(text, " ")
    after = F.when(space > 0, F.substring(text, space + 1, F.length(text)))
    return F.substring_index(after, ":", 1)


def strict_date(text: str | Column) -> Column:
    """DATE of 'yyyy-MM-dd' text; NULL when the text is not a valid date."""
    text = _col(text)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(text, "yyyy-MM-dd"))
