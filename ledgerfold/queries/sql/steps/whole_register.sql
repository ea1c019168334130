-- uses: processed
FROM processed
UNION ALL BY NAME
FROM audit_rev_ext ANTI JOIN processed USING (extraction_seq)
