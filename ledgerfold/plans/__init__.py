"""Jobs that compose operators into ledgers, runs and other pipelines that read and write data."""
