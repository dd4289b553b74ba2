"""Native Spark column expressions that never raise on malformed data."""
