"""DataFrame -> DataFrame operators: scans, lookups, aggregates and rankings."""
