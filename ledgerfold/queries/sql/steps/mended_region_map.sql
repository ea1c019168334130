FROM region_map_mended
