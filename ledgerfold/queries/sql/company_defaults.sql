-- uses: dated_defaults, run_dates=year_end_date
SELECT * EXCLUDE (scope) FROM dated_defaults
