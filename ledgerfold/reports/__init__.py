"""Control and management reports for the extraction run."""
