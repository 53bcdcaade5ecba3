"""Column expressions: event time parsing, alert texts and stored-type conversion."""
