"""Column -> Column functions and the per-page HTML helpers used in tasks."""
