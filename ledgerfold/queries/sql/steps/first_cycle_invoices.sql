-- uses: document_cycles
FROM document_cycles WHERE ext_group_id = 0 AND scope = DATE '2024-07-01'
