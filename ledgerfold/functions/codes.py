"""Parse and format the codes stored as strings in billing data."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerfold.settings import BillClasses


def revenue_code(text: Column) -> Column:
    """Parse a bill line's code: 1 to 18 ASCII digits, optionally space-padded. Null if invalid."""
    return F.when(text.rlike(r"\A *[0-9]{1,18} *\z"), text.cast("bigint"))


def leading_integer(text: Column) -> Column:
    """Parse the signed integer prefix of ``text``, ignoring leading spaces. Return 0 if absent.

    Values that overflow 64 bits return null because they cannot be valid ids.
    """
    digits = F.regexp_extract(text, r"\A *([+-]?[0-9]+)", 1)
    return F.when(digits == "", 0).otherwise(digits.try_cast("bigint"))


def region_in_name(name: Column) -> Column:
    """Extract the sales region (last two characters) from a code name, or null if too short."""
    return F.when(F.length(name) >= 2, F.substring(name, -2, 2))


def region_text(number: Column) -> Column:
    """Zero-pad a region number to two digits without truncating: 0 is ``00``, 100 is ``100``."""
    return F.when(number >= 0, F.format_string("%02d", number)).when(
        number < 0, F.format_string("%03d", number)
    )


def translate(key: Column, mapping: Mapping) -> Column:
    """Look up the string for ``key`` in a small literal map, returning null if missing."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair))[
        key
    ]


def bill_class(bill_type: Column, classes: BillClasses) -> Column:
    """Map a bill type to its class, or null if the type is not extracted."""
    return translate(
        bill_type, {t: name for name, types in classes.items() for t in types}
    )


def extraction_seq(run_date: date, number: Column) -> Column:
    """Format an extraction's sequence id for the register, such as ``25-0000042``."""
    return F.format_string(f"{run_date:%y}-%07d", number)


def parse_extraction_seq(seq: Column) -> tuple[Column, Column]:
    """Parse an extraction sequence id into year and number. Both are null if it is malformed."""
    valid_seq = F.when(seq.rlike(r"\A[0-9]{2}-[0-9]{7,18}\z"), seq)
    return valid_seq.substr(1, 2).cast("int"), valid_seq.substr(4, 18).cast("bigint")
