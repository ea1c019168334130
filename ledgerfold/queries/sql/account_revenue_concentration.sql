-- uses: account_revenue, scoped_invoices=all_invoices
SELECT invoicing_co_id, account_num, revenue_mny, place, running::BIGINT AS running_mny,
       running::DOUBLE / total::DOUBLE AS running_share,
       CASE WHEN (running - revenue_mny) * 100 < total * 80 THEN 'A'
            WHEN (running - revenue_mny) * 100 < total * 95 THEN 'B' ELSE 'C' END AS tier
FROM (SELECT *, row_number() OVER ranking AS place, sum(revenue_mny) OVER ranking AS running,
             sum(revenue_mny) OVER (PARTITION BY invoicing_co_id) AS total
      FROM account_revenue WHERE revenue_mny > 0
      WINDOW ranking AS (PARTITION BY invoicing_co_id ORDER BY revenue_mny DESC, account_num))
