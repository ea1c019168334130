-- uses: whole_register
FROM whole_register
