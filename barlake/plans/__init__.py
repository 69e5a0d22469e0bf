"""End-to-end jobs: loading, backfilling, unpacking, migrating and exporting."""
