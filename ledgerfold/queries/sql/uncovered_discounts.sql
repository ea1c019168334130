-- uses: offsets
SELECT x.invoicing_co_id, discount_code_id, charge_code_id, region_code,
       count(DISTINCT x) AS extraction_count, sum(discount_mny)::BIGINT AS discount_mny
FROM offsets WHERE NOT covered GROUP BY ALL
