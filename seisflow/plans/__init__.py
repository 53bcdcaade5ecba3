"""End-to-end jobs: the incremental batch, the load with alerts, backfill and reload."""
