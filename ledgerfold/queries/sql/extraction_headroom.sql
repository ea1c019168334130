-- Only the codes that some company allocates by account region are kept apart by it.
-- uses: tagged_lines
WITH slices AS (
    SELECT x, revenue_code_id,
           if(revenue_code_id IN (SELECT revenue_code_id FROM rev_criteria
                                  WHERE region_criteria = 3), region, NULL) AS account_region,
           sum(amount_mny) AS billed,
           sum(amount_mny) FILTER (is_first_bill_row AND has_attributes) AS regional
    FROM tagged_lines
    LEFT JOIN (SELECT *, true AS has_attributes FROM accountattributes) USING (account_num)
    GROUP BY 1, 2, 3)
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, tot_revenue_mny, volume_mny,
       volume_mny IS NOT NULL AS in_range, 9223372036854775807 // nullif(volume_mny, 0) AS headroom
FROM (SELECT x, try_cast(sum(billed) AS BIGINT) AS tot_revenue_mny,
             try_cast(sum(greatest(abs(billed), abs(regional))) AS BIGINT) AS volume_mny
      FROM slices GROUP BY x)
