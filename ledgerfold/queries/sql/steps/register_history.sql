SELECT coalesce(max(try_cast(left(extraction_seq, 2) AS INT)), 0) AS last_year,
       coalesce(max(try_cast(right(extraction_seq, 7) AS BIGINT)), 0) AS last_number
FROM audit_rev_ext WHERE regexp_full_match(extraction_seq, '[0-9]{2}-[0-9]{7}')
