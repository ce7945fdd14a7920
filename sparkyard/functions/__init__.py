"""Column expressions used by the jobs: tokenisers, units, log fields, hashing."""
