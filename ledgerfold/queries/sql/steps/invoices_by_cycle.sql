-- uses: document_cycles
FROM document_cycles WHERE ext_group_id = 0
