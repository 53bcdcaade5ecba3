"""DataFrame -> DataFrame operators of the load: dedup, filters, mark and alerts."""
