SELECT invoicing_co_id, region_code AS region, min(sales_region_id) AS sales_region_id
FROM region_map GROUP BY ALL
