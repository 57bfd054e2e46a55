"""Table contracts, typed reads, type conforming, defaults, surrogate keys and writers."""
