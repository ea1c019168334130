-- Every cell after every turn. A row without a code carries the turn's failure, if any.
-- uses: routes, gross_cells, offsets, turns
WITH RECURSIVE opening AS (
    SELECT c.x, revenue_code_id, c.region_code, orig_revenue_mny,
           coalesce(min(balance_mny), orig_revenue_mny) AS balance
    FROM gross_cells c LEFT JOIN offsets o
      ON c.x = o.x AND revenue_code_id = charge_code_id AND c.region_code = o.region_code
    GROUP BY c.x, revenue_code_id, c.region_code, orig_revenue_mny
    UNION ALL
    SELECT DISTINCT x, NULL, NULL, 0, 0 FROM routes),
state AS (
    SELECT x, 0::BIGINT AS turn, revenue_code_id, region_code, orig_revenue_mny,
           balance AS specified, balance AS general, NULL::BIGINT AS pool_mny,
           NULL::BIGINT AS discount_mny, false AS cell_created, NULL::VARCHAR AS reason
    FROM opening
    UNION ALL (
        WITH candidates AS (
            SELECT t.*, is_new, orig_revenue_mny, specified, general,
                   if(is_new, second_code, revenue_code_id) AS code,
                   if(is_new, '01', region_code) AS region,
                   if(revenue_type = 'DS', specified, general) AS balance,
                   coalesce(list_contains(charges, code), false) AS is_target
            FROM state s JOIN turns t ON t.x = s.x AND t.turn = s.turn + 1,
                 (VALUES (false), (true)) AS copies(is_new)
            WHERE NOT is_new OR (revenue_code_id IS NULL AND is_adjustment)
            QUALIFY NOT is_new
                 OR count(*) FILTER (revenue_code_id = second_code) OVER (PARTITION BY t.x) = 0),
        pooled AS (
            SELECT *,
                   is_target AND (is_adjustment OR revenue_type = 'DG' OR balance >= 0) AS receives,
                   sum(if(is_target AND specified > 0 AND general > 0, balance, 0))
                       OVER (PARTITION BY x)::BIGINT AS pool
            FROM candidates),
        checked AS (
            SELECT *, balance::DOUBLE / pool::DOUBLE * amount_mny::DOUBLE / 1000 * 100 AS cents,
                   CASE WHEN fault IS NOT NULL THEN fault
                        WHEN NOT bool_or(is_target) OVER (PARTITION BY x) THEN '23'
                        WHEN NOT is_adjustment AND pool = 0
                             AND bool_or(receives) OVER (PARTITION BY x) THEN '16' END AS failure
            FROM pooled),
        shared AS (
            SELECT *, CASE WHEN failure IS NOT NULL OR NOT receives THEN NULL
                           WHEN is_adjustment THEN amount_mny
                           ELSE trunc(if(cents * 10 - floor(cents) * 10 > 4, ceil(cents) / 100,
                                         floor(cents) * 10 / 1000) * 1000)::BIGINT END AS given
            FROM checked)
        SELECT x, turn, code, region, orig_revenue_mny,
               if(revenue_type = 'DS', coalesce(balance + given, specified), specified),
               coalesce(balance + given, general), pool, given, is_new, failure
        FROM shared WHERE NOT is_new OR failure IS NULL))
FROM state
