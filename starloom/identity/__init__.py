"""Identity resolution: find accounts that belong to the same person, which deduplication by id misses."""
