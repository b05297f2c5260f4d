"""Batch jobs: the mart's refresh, backfills and repairs, scheduled reports, dashboard and seeding."""
