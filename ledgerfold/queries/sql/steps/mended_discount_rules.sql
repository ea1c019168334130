FROM discount_rules_mended
