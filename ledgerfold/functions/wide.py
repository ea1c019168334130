"""SQL for monetary sums that may exceed 64 bits. Overflow gives null instead of failing the job."""

WIDE_DECIMAL = "decimal(38, 0)"
_LIMB_BASE = 1 << 32


def wide_sum(amount: str) -> str:
    """Build SQL for the exact decimal sum of bigints, independent of row order.

    Summing decimals allocates objects for every row. To avoid that, the high and low halves are
    summed as bigints and combined once per group.
    """
    high, low = (
        f"try_sum(({amount}) {operator} {_LIMB_BASE})" for operator in ("div", "%")
    )
    return f"(CAST({high} AS decimal(19, 0)) * {_LIMB_BASE} + {low})"


def checked_sum(amount: str) -> str:
    """Build SQL for a bigint sum that is null on overflow or any null input (upstream overflow)."""
    return (
        f"if(every(({amount}) IS NOT NULL), {try_cast_bigint(wide_sum(amount))}, NULL)"
    )


def try_cast_bigint(expr: str) -> str:
    return f"try_cast({expr} AS bigint)"
