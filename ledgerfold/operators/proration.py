"""Apply prorated discounts sequentially, each to the balances left by the previous ones.

Shares are rounded at every step, so there is no closed form. The sequence is a fold over the
book's discounts with Spark's ``aggregate`` function: all extractions are processed in parallel
in one stage, regardless of the number of discounts or their stacking depth.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerfold.functions.arrays import let
from ledgerfold.functions.money import ShareFunction, booked_share, share_overflows
from ledgerfold.keys import BOOK_KEY
from ledgerfold.operators.failures import FailureReason

#: Region of the cell that the adjustment discount creates when its charge code has no cells.
ADJUSTMENT_REGION = "01"

_STATE_DDL = """struct<
    cells array<struct<revenue_code_id bigint, region_code string, orig_revenue_mny bigint,
                       post_specified_mny bigint, post_general_mny bigint,
                       discount_codes array<bigint>>>,
    shares array<struct<discount_code_id bigint, charge_code_id bigint, region_code string,
                        revenue_type string, pool_mny bigint, discount_mny bigint,
                        balance_mny bigint, cell_created boolean>>,
    skipped array<struct<discount_code_id bigint, revenue_code_id bigint, region_code string,
                         balance_mny bigint>>,
    failures array<struct<revenue_code_id bigint, reason string>>>"""

_EMPTY_CELL_SQL = f"""struct(
    adjustment.charge_code_id AS revenue_code_id, '{ADJUSTMENT_REGION}' AS region_code,
    0L AS orig_revenue_mny, 0L AS post_specified_mny, 0L AS post_general_mny,
    filter(discounts, d -> array_contains(d.charge_codes, adjustment.charge_code_id))
        .revenue_code_id AS discount_codes)"""


def prorate(books: DataFrame, share: ShareFunction = booked_share) -> DataFrame:
    """Apply each book's ``discounts`` to its ``cells``.

    Records the ``shares``, the negative cells that were ``skipped``, and ``failures``.
    """
    # Unpack with a generator so that predicate pushdown cannot duplicate the fold expression.
    return books.select(
        "*", F.explode(F.array(_fold_discounts(share))).alias("closing")
    ).selectExpr("* EXCEPT (cells, failures, closing)", "closing.*")


def get_adjustment_shares(books: DataFrame) -> DataFrame:
    """Return the adjustment discount's shares from prorated books."""
    return books.selectExpr(
        *BOOK_KEY,
        "inline(filter(shares, s -> s.discount_code_id = adjustment.discount_code_id))",
    )


def compute_discount_pools(books: DataFrame) -> DataFrame:
    """Compute the pool, amount and rate of each prorated discount applied to at least one cell."""
    return (
        books.selectExpr(*BOOK_KEY, "inline(shares)")
        .groupBy(*BOOK_KEY, "discount_code_id", "revenue_type", "pool_mny")
        .agg(
            F.expr("count(*) AS cell_count"),
            F.expr("sum(discount_mny) AS discount_mny"),
        )
        .selectExpr("*", "try_divide(-discount_mny, pool_mny) AS discount_rate")
    )


def compute_stacking_depth(routed_codes: DataFrame) -> DataFrame:
    """Compute how each prorated discount stacks on earlier ones that share a charge code with it.

    ``rests_on`` counts these dependencies; ``depth`` is the length of the longest dependency chain.
    """
    stacking_sql = """
        aggregate(
            discounts,
            CAST(array() AS array<struct<discount_code_id bigint, charge_codes array<bigint>,
                                         rests_on bigint, depth int>>),
            (earlier, d) -> concat(earlier, transform(
                array(filter(earlier, e -> arrays_overlap(e.charge_codes, d.charge_codes))),
                beneath -> struct(d.revenue_code_id AS discount_code_id,
                                  d.charge_codes AS charge_codes,
                                  bigint(size(beneath)) AS rests_on,
                                  1 + nvl(array_max(beneath.depth), 0) AS depth))))"""
    ordered_discounts_sql = "sort_array(collect_list(struct(step, revenue_code_id, charge_codes))) AS discounts"
    return (
        routed_codes.filter("route = 'PRORATE'")
        .groupBy(*BOOK_KEY)
        .agg(F.expr(ordered_discounts_sql))
        .selectExpr(*BOOK_KEY, f"inline({stacking_sql})")
        .drop("charge_codes")
    )


@cache
def _fold_discounts(share: ShareFunction) -> Column:
    initial_state = F.expr(
        f"CAST(struct(cells, array(), array(), failures) AS {_STATE_DDL})"
    )
    return F.aggregate(
        "discounts",
        initial_state,
        lambda state, terms: _DiscountStep(state, terms, share).take(),
    )


class _DiscountStep:
    """Expression builder that applies one discount to the accumulated fold state.

    All specific discounts are applied before the general ones, and until then a cell's two
    balances are equal. Every step can therefore use ``post_general_mny`` as the current balance.
    """

    def __init__(self, state: Column, terms: Column, share: ShareFunction) -> None:
        self.state = state
        self.terms = terms
        self.share = share
        adjustment_charge_code = F.col("adjustment.charge_code_id")
        self.is_specific = ~terms["is_general"]
        self.is_adjustment = terms["revenue_code_id"].eqNullSafe(
            F.col("adjustment.discount_code_id")
        )
        #: The code for which this step creates a cell, or null if it creates none.
        self.opened_code = F.when(
            self.is_adjustment
            & ~F.array_contains(
                state["cells"]["revenue_code_id"], adjustment_charge_code
            ),
            adjustment_charge_code,
        )
        self.cells = F.when(self.opened_code.isNull(), state["cells"]).otherwise(
            F.concat(state["cells"], F.array(F.expr(_EMPTY_CELL_SQL)))
        )

    def take(self) -> Column:
        """Return the state after this step. A failed discount leaves all cells unchanged."""
        return let(
            F.filter(self.cells, self._is_target),
            lambda targets: let(
                self._pool(targets), lambda pool: self._settle(targets, pool)
            ),
        )

    def _settle(self, targets: Column, pool: Column) -> Column:
        needs_pool = ~self.is_adjustment & F.exists(targets, self._receives)
        has_overflow = pool.isNull() | F.exists(
            targets, lambda cell: self._overflows(cell, pool)
        )
        failure_reason = F.coalesce(
            F.col("adjustment.fault"),
            F.when(F.size(targets) == 0, FailureReason.NO_TARGETS),
            F.when((pool == 0) & needs_pool, FailureReason.ZERO_BASE),
            F.when(~self.is_adjustment & has_overflow, FailureReason.OUT_OF_RANGE),
        )
        cell_shares = F.transform(targets, lambda cell: self._with_share(cell, pool))
        return F.when(
            failure_reason.isNull(), let(cell_shares, lambda x: self._apply(x, pool))
        ).otherwise(self._fail(failure_reason))

    def _is_target(self, cell: Column) -> Column:
        return F.array_contains(cell["discount_codes"], self.terms["revenue_code_id"])

    @staticmethod
    def _pool(targets: Column) -> Column:
        """Sum the positive balances, returning null on 64-bit overflow."""

        def add_balance(pool: Column, cell: Column) -> Column:
            balance = cell["post_general_mny"]
            is_pooled = (cell["post_specified_mny"] > 0) & (balance > 0)
            return F.when(is_pooled, F.try_add(pool, balance)).otherwise(pool)

        return F.aggregate(targets, F.expr("0L"), add_balance)

    def _receives(self, cell: Column) -> Column:
        """Check whether the cell is eligible for a share.

        Specific discounts skip negative cells. General discounts apply to them, even though the
        pool excludes them.
        """
        return ~self.is_specific | (cell["post_general_mny"] >= 0)

    def _overflows(self, cell: Column, pool: Column) -> Column:
        balance = cell["post_general_mny"]
        return share_overflows(
            balance, pool, self.terms["amount_mny"]
        ) & self._receives(cell)

    def _with_share(self, cell: Column, pool: Column) -> Column:
        """Pair the cell with its share, which is null if the cell is skipped.

        The adjustment discount is applied in full to each cell.
        """
        amount = self.terms["amount_mny"]
        share = F.when(self.is_adjustment, amount).when(
            self._receives(cell), self.share(cell["post_general_mny"], pool, amount)
        )
        return F.struct(cell.alias("cell"), share.alias("share"))

    def _apply(self, cell_shares: Column, pool: Column) -> Column:
        non_targets = F.filter(self.cells, lambda cell: ~self._is_target(cell))
        applied = F.filter(cell_shares, lambda target: target["share"].isNotNull())
        shares = F.transform(applied, lambda target: self._record(target, pool))
        skipped = F.filter(cell_shares, lambda target: target["share"].isNull())["cell"]
        return F.struct(
            F.concat(non_targets, F.transform(cell_shares, self._new_cell)).alias(
                "cells"
            ),
            F.concat(self.state["shares"], shares).alias("shares"),
            F.concat(self.state["skipped"], F.transform(skipped, self._skip)).alias(
                "skipped"
            ),
            self.state["failures"].alias("failures"),
        )

    def _skip(self, cell: Column) -> Column:
        return F.struct(
            self.terms["revenue_code_id"].alias("discount_code_id"),
            cell["revenue_code_id"].alias("revenue_code_id"),
            cell["region_code"].alias("region_code"),
            cell["post_general_mny"].alias("balance_mny"),
        )

    def _new_cell(self, target: Column) -> Column:
        cell = target["cell"]
        balance = F.try_add(
            cell["post_general_mny"], F.coalesce(target["share"], F.lit(0))
        )
        post_specified = F.when(self.is_specific, balance).otherwise(
            cell["post_specified_mny"]
        )
        cell = cell.withField("post_specified_mny", post_specified)
        return cell.withField("post_general_mny", balance)

    def _record(self, target: Column, pool: Column) -> Column:
        cell, share = target["cell"], target["share"]
        return F.struct(
            self.terms["revenue_code_id"].alias("discount_code_id"),
            cell["revenue_code_id"].alias("charge_code_id"),
            cell["region_code"].alias("region_code"),
            self.terms["revenue_type"].alias("revenue_type"),
            pool.alias("pool_mny"),
            share.alias("discount_mny"),
            F.try_add(cell["post_general_mny"], share).alias("balance_mny"),
            cell["revenue_code_id"].eqNullSafe(self.opened_code).alias("cell_created"),
        )

    def _fail(self, reason: Column) -> Column:
        code = self.terms["revenue_code_id"]
        failure = F.struct(code.alias("revenue_code_id"), reason.alias("reason"))
        return self.state.withField(
            "failures", F.concat(self.state["failures"], F.array(failure))
        )
