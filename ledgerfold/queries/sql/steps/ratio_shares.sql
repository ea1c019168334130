-- The exact quota is numerator / denominator, with a positive denominator.
-- uses: routes, weights
SELECT x, revenue_code_id, region_code, amount_mny,
       region_mny::HUGEINT * amount_mny * sign(total_mny) AS numerator,
       abs(total_mny)::HUGEINT AS denominator,
       region_mny::DOUBLE / total_mny::DOUBLE * amount_mny::DOUBLE / 1000 * 100 AS cents,
       trunc(if(cents * 10 - floor(cents) * 10 > 4, ceil(cents) / 100, floor(cents) * 10 / 1000)
             * 1000)::BIGINT AS booked_mny
FROM routes JOIN weights USING (x)
WHERE route = 'RATIO' AND total_mny != 0
