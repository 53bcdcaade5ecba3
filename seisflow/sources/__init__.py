"""Sources: landed payloads and records, the feed configuration, polling and JDBC."""
