FROM rev_criteria_mended
