-- Nothing leaves this source, so every later row is new, and of a claimed invoice a resending.
WITH later AS (
    SELECT *, count(*) AS row_change, count(*) AS new_rows
    FROM inv_summary WHERE loaded_dtm >= TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY ALL),
claims AS (
    SELECT account_num, bill_sequence, invoice_type, max(ext_group_id) AS claimed_group
    FROM inv_summary
    WHERE loaded_dtm < TIMESTAMPTZ '2024-10-01 00:00:00+00'
      AND invoice_type = 'IN' AND ext_group_id > 0
    GROUP BY ALL)
SELECT later.*, claimed_group, if(claimed_group IS NULL, NULL, 'RESENT') AS change_kind
FROM later LEFT JOIN claims USING (account_num, bill_sequence, invoice_type)
