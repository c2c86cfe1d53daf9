"""Reports on silver sales and the star schema. All sums ignore nulls and return 0 if there are no non-null values."""
