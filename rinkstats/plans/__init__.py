"""End-to-end jobs: page grid, backfill, weekly refresh, rollup and publication."""
