-- uses: routes
SELECT *, sum(region_mny) OVER (PARTITION BY x)::BIGINT AS total_mny
FROM (SELECT x, right(revenue_code_name, 2) AS region_code, sum(amount_mny)::BIGINT AS region_mny
      FROM routes WHERE derive_ratio_use = 'Y' GROUP BY ALL)
