"""Extraction failure reasons. Failures are logged as rows and never stop other extractions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


class FailureReason:
    """Reason codes used in the failure log."""

    # Validation failures: the extraction is not allocated at all.
    UNKNOWN_COMPANY = "10"
    NO_POLICY = "12"
    BAD_NAME = "NAME"
    MANY_CHARGES = "RULES"
    # Allocation failures: the affected code is not booked; other codes are still processed.
    UNKNOWN_ROUTE = "ROUTE"
    NO_DEFAULT_REGION = "15"
    ZERO_BASE = "16"
    REVENUE_WITHOUT_ACCOUNTS = "17"
    REVENUE_UNMAPPED = "18"
    DISCOUNT_WITHOUT_ACCOUNTS = "19"
    DISCOUNT_UNMAPPED = "20"
    NO_CHARGE_CODE = "21"
    NO_TARGETS = "23"
    NO_ADJUSTMENT_PAIR = "26"
    BAD_ADJUSTMENT_PAIR = "27"
    # Reconciliation failures: all codes are booked, but the difference from the billed total
    # cannot be posted.
    NO_PLUG_CODE = "24"
    NO_PLUG_REGION = "25"
    # If logged with a code, that code is not booked. Otherwise the extraction's totals overflowed.
    OUT_OF_RANGE = "OVERFLOW"


REASON_DESCRIPTIONS = {
    FailureReason.UNKNOWN_COMPANY: "the register names a company that does not exist",
    FailureReason.NO_POLICY: "the company has no allocation policy for this code",
    FailureReason.BAD_NAME: "the name of this code does not carry a sales region of the company",
    FailureReason.MANY_CHARGES: "this account-region discount has more than one charge rule",
    FailureReason.UNKNOWN_ROUTE: "no allocation rule fits the criteria and type of the policy",
    FailureReason.NO_DEFAULT_REGION: "there are no regional weights and no default region is in force",
    FailureReason.ZERO_BASE: "the amounts by which this code is split add up to zero",
    FailureReason.REVENUE_WITHOUT_ACCOUNTS: "no account billed with this revenue has attributes",
    FailureReason.REVENUE_UNMAPPED: "an account region billed with this revenue has no sales region",
    FailureReason.DISCOUNT_WITHOUT_ACCOUNTS: "no account given this discount has attributes",
    FailureReason.DISCOUNT_UNMAPPED: "an account region given this discount has no sales region",
    FailureReason.NO_CHARGE_CODE: "no rule names a charge code for this discount",
    FailureReason.NO_TARGETS: "none of the charge codes of this discount has a cell",
    FailureReason.NO_ADJUSTMENT_PAIR: "the adjustment pair is not configured",
    FailureReason.BAD_ADJUSTMENT_PAIR: "the adjustment pair is not two codes with a comma between them",
    FailureReason.OUT_OF_RANGE: "a share or a sum is too large to be booked",
    FailureReason.NO_PLUG_CODE: "a difference is left and no default revenue code is in force",
    FailureReason.NO_PLUG_REGION: "a difference is left and no default region is in force",
}


def describe_reason(reason: Column) -> Column:
    """Look up the description of a reason code."""
    return F.from_json(F.lit(json.dumps(REASON_DESCRIPTIONS)), "map<string, string>")[
        reason
    ]
