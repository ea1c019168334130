"""Models trained on billing history to assess monthly revenue and impute missing data."""
