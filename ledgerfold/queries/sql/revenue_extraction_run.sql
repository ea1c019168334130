-- uses: processed
FROM processed
