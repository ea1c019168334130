"""Key columns and column groups shared across the library."""

ACCOUNT = ("account_num",)

#: Identifies a bill by account and sequence number.
BILL_KEY = (*ACCOUNT, "bill_seq")

#: Identifies a run's data for one company, bill class and VAT date, which succeeds or fails as a unit.
EXTRACTION_KEY = ("invoicing_co_id", "bill_type_name", "vat_date")

#: Identifies an extraction within a scope. Scopes are isolated, so one scan of the bill lines can
#: process multiple invoice groups, deliveries or rule versions. A standard run has a single scope.
BOOK_KEY = ("scope", *EXTRACTION_KEY)

#: Identifies a row in an extraction's regional ledger.
CELL_KEY = ("revenue_code_id", "region_code")

#: Identifies a revenue code within a company.
COMPANY_CODE_KEY = ("invoicing_co_id", "revenue_code_id")

#: Cell amounts: gross, net of specific discounts, and net of specific and general discounts.
CELL_AMOUNT_COLUMNS = ("orig_revenue_mny", "post_specified_mny", "post_general_mny")
