"""Data quality checks that measure and diagnose issues without modifying or dropping source rows."""
