"""Column-level helpers: histogram ranks and tiers, text aggregates and
array text forms."""
