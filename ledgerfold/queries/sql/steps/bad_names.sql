-- uses: codes
FROM (SELECT x, revenue_code_id, revenue_code_name,
             NOT starts_with(revenue_code_name, 'ET') AS bad_prefix,
             length(revenue_code_name) != 12 AS bad_length,
             length(revenue_code_name) < 2 OR NOT EXISTS (
                 FROM company_regions r
                 WHERE r.invoicing_co_id = c.invoicing_co_id AND r.region_criteria IS NULL
                   AND r.region_id = right(revenue_code_name, 2)) AS bad_region
      FROM codes c
      WHERE derive_ratio_use = 'Y' OR (region_criteria = 1 AND revenue_type = 'RE'))
WHERE bad_prefix OR bad_length OR bad_region
