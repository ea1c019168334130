-- uses: turns
WITH RECURSIVE rests AS (
    SELECT a.x, a.turn, b.turn AS beneath
    FROM turns a JOIN turns b
      ON a.x = b.x AND b.turn < a.turn AND list_has_any(a.charges, b.charges)),
chains AS (
    SELECT x, turn, 1 AS depth FROM turns
    UNION
    SELECT r.x, r.turn, depth + 1 FROM chains c JOIN rests r ON r.x = c.x AND beneath = c.turn)
SELECT x.invoicing_co_id, x.bill_type_name, x.vat_date, discount_code_id,
       count(DISTINCT beneath) AS rests_on, max(depth) AS depth
FROM turns JOIN chains USING (x, turn) LEFT JOIN rests USING (x, turn) GROUP BY ALL
