"""Query plans over the input tables and the daily and backfill jobs."""
