"""Housing market analytics: prices, sales volumes, indexes and publication lag."""
