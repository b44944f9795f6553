"""End-to-end jobs. Each is a function of (spark, folder of source tables)."""
