SELECT row_number() OVER () AS line_row, *,
       CASE WHEN regexp_full_match(group_attr_1, ' *[0-9]{1,18} *')
            THEN trim(group_attr_1, ' ')::BIGINT END AS revenue_code_id,
       coalesce(sum_attr_1_value, 0) AS amount_mny,
       date_trunc('month', make_timestamp(epoch_us(created_dtm)))::DATE AS line_month
FROM billdetails
