-- uses: tagged_lines, charge_rules
WITH sums AS (
    SELECT invoicing_co_id, account_num, bill_seq, revenue_code_id, sum(amount_mny) AS money
    FROM tagged_lines GROUP BY ALL),
targets AS (
    SELECT s.invoicing_co_id, account_num, bill_seq, r.revenue_code_id, charge_code_id,
           money AS charge
    FROM sums s JOIN charge_rules r
      ON r.invoicing_co_id = s.invoicing_co_id AND charge_code_id = s.revenue_code_id
    WHERE money > 0),
split AS (
    SELECT *, coalesce(money * charge // sum(charge) OVER discount, 0) AS part,
           row_number() OVER (discount ORDER BY charge DESC, charge_code_id) AS place
    FROM sums
    SEMI JOIN (SELECT invoicing_co_id, discount_revenue_code_id AS revenue_code_id
               FROM discount_rules) USING (invoicing_co_id, revenue_code_id)
    LEFT JOIN targets USING (invoicing_co_id, account_num, bill_seq, revenue_code_id)
    WINDOW discount AS (PARTITION BY invoicing_co_id, account_num, bill_seq, revenue_code_id))
SELECT invoicing_co_id, account_num, bill_seq, revenue_code_id AS discount_code_id, charge_code_id,
       (part + if(place = 1, money - sum(part) OVER discount, 0))::BIGINT AS discount_mny
FROM split
WINDOW discount AS (PARTITION BY invoicing_co_id, account_num, bill_seq, revenue_code_id)
