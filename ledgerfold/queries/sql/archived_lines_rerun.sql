-- uses: register_after_rerun
FROM register_after_rerun
