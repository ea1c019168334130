WITH setting AS (
    SELECT count(*) AS found, min(string_value) AS pair
    FROM (FROM config_variables WHERE module = 'REVEXT' AND name = 'DISC_ADJ_REVENUE'
          ORDER BY effective_date DESC NULLS LAST, string_value NULLS LAST LIMIT 1))
SELECT CASE WHEN found = 0 THEN '26' WHEN pair IS NULL OR NOT contains(pair, ',') THEN '27' END
           AS fault,
       coalesce(try_cast(regexp_extract(pair, '^ *([+-]?[0-9]+)', 1) AS BIGINT), 0) AS first_code,
       coalesce(try_cast(regexp_extract(pair, '^[^,]*, *([+-]?[0-9]+)', 1) AS BIGINT), 0)
           AS second_code
FROM setting
