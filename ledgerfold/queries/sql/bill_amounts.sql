-- The unusual bills without their scores and flags.
SELECT account_num, bill_seq, coalesce(sum(sum_attr_1_value), 0)::BIGINT AS amount_mny
FROM billdetails WHERE revenue_feed_id = -1 GROUP BY ALL
