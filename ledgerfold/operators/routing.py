"""Assign each code its allocation rule and processing order."""

from pyspark.sql import DataFrame

from ledgerfold.keys import BOOK_KEY

#: SQL expression that maps a policy to its allocation rule.
ROUTE = """
    CASE WHEN revenue_type = 'RE' AND region_criteria = 1 THEN 'SUFFIX'
         WHEN revenue_type = 'RE' AND region_criteria = 2 THEN 'RATIO'
         WHEN revenue_type = 'RE' AND region_criteria = 3 THEN 'ACCOUNT'
         WHEN revenue_type = 'RE' AND region_criteria = 4 THEN 'NATIONAL'
         WHEN revenue_type = 'RE' AND region_criteria > 5 THEN 'CRITERIA'
         WHEN revenue_type = 'DS' AND region_criteria = 3 THEN 'ACCOUNT_DISCOUNT'
         WHEN revenue_type IN ('DS', 'DG') AND region_criteria = 5 THEN 'PRORATE'
         ELSE 'UNKNOWN' END"""

_STEP_NUMBER_SQL = f"""
    row_number() OVER (
        PARTITION BY {", ".join(BOOK_KEY)}
        ORDER BY revenue_type DESC NULLS FIRST, region_criteria NULLS LAST, revenue_code_id)"""


def route(validated_codes: DataFrame) -> DataFrame:
    """Add ``route`` and ``step``. The route is null for codes of an invalid extraction.

    Revenue (RE) is processed first, then specific discounts (DS), then general discounts (DG).
    """
    return validated_codes.selectExpr(
        "*", f"if(is_valid, {ROUTE}, NULL) AS route", f"{_STEP_NUMBER_SQL} AS step"
    )
