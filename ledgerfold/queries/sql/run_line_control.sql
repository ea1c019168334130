-- uses: judged_lines, runs, run_dates=year_end_date
SELECT (SELECT new_group FROM runs) AS ext_group_id,
       count(*) - count(reason) AS accepted_lines,
       coalesce(sum(amount_mny) FILTER (reason IS NULL), 0)::BIGINT AS accepted_mny,
       count(reason) AS rejected_lines,
       coalesce(sum(amount_mny) FILTER (reason IS NOT NULL), 0)::BIGINT AS rejected_mny
FROM judged_lines
