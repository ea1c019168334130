-- uses: processed, worklist
SELECT invoicing_co_id, status, count(*) AS extraction_count,
       count(*) FILTER (leftover) AS leftover_count,
       sum(tot_revenue_mny)::BIGINT AS tot_revenue_mny, sum(cell_count)::BIGINT AS cell_count,
       sum(allocated_mny)::BIGINT AS allocated_mny, bool_or(status = 'FAILED') OVER () AS run_failed
FROM processed JOIN (SELECT extraction_seq, leftover FROM worklist) USING (extraction_seq)
GROUP BY invoicing_co_id, status
