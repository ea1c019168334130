SELECT *, true AS has_policy FROM rev_criteria
QUALIFY row_number() OVER (
    PARTITION BY invoicing_co_id, revenue_code_id
    ORDER BY region_criteria NULLS LAST, revenue_type NULLS LAST, derive_ratio_use NULLS LAST) = 1
