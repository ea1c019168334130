"""Monetary arithmetic. Amounts are always integers in thousandths of the currency unit."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An allocation function mapping (part, whole, amount) to the part's pro rata share of the amount.
ShareFunction = Callable[[Column, Column, Column], Column]

_INT64_DECIMAL = "decimal(19,0)"
#: Slightly below 2 ** 63 to leave headroom for rounding.
_MAX_AMOUNT = 9.223372e18


def booked_share(part: Column, whole: Column, amount: Column) -> Column:
    """Return ``part / whole`` of ``amount`` with ledger cent rounding. ``whole`` must be nonzero.

    Fractions above 0.4 cents round up; all others round down. Booked ledgers were computed in
    IEEE doubles, so the order of operations must be preserved: a share can be one thousandth too
    low (100% of 2010 gives 2009). :func:`exact_share` avoids this floating-point error.
    """
    cents = part.cast("double") / whole * amount / 1000 * 100
    floored_thousandths = F.floor(cents).cast("double") * 10
    should_round_up = cents * 10 - floored_thousandths > 4
    units = F.when(should_round_up, F.ceil(cents) / 100).otherwise(
        floored_thousandths / 1000
    )
    return (units * 1000).cast("bigint")


def share_overflows(part: Column, whole: Column, amount: Column) -> Column:
    """Check whether the share, or ``part`` plus the share, overflows 64 bits."""
    share = F.try_divide(part.cast("double"), whole) * amount
    return F.greatest(F.abs(share), F.abs(share + part)) > _MAX_AMOUNT


def exact_share(part: Column, whole: Column, amount: Column) -> Column:
    """Apply the cent rounding of :func:`booked_share` using exact arithmetic."""
    shifted_ceiling = 5 - floor_share(-part, whole, amount)
    return shifted_ceiling - F.pmod(shifted_ceiling, F.lit(10))


def truncated_share(part: Column, whole: Column, amount: Column) -> Column:
    """Truncate ``part * amount / whole`` toward zero. Exact even if the product exceeds 64 bits."""
    return F.call_function(
        "div", _wide_product(part, amount), whole.cast(_INT64_DECIMAL)
    )


def floor_share(part: Column, whole: Column, amount: Column) -> Column:
    """Round ``part * amount / whole`` toward negative infinity using exact arithmetic."""
    was_rounded_up = _signed_remainder(part, whole, amount) < 0
    return truncated_share(part, whole, amount) - was_rounded_up.cast("bigint")


def share_remainder(part: Column, whole: Column, amount: Column) -> Column:
    """Return the remainder of :func:`floor_share`, in units of ``1 / abs(whole)`` thousandths."""
    return F.pmod(_signed_remainder(part, whole, amount), F.abs(whole))


def currency_text(money: Column) -> Column:
    """Format an amount in currency units with three decimal places: -50 becomes ``-0.050``."""
    return (money.cast(_INT64_DECIMAL) * F.expr("0.001BD")).cast("string")


def _wide_product(left: Column, right: Column) -> Column:
    return left.cast(_INT64_DECIMAL) * right.cast(_INT64_DECIMAL)


def _signed_remainder(part: Column, whole: Column, amount: Column) -> Column:
    """Return the remainder of the truncating division, with the sign of the quotient."""
    remainder = (_wide_product(part, amount) % whole.cast(_INT64_DECIMAL)).cast(
        "bigint"
    )
    return remainder * F.when(whole < 0, -1).otherwise(1)
