"""Column expressions for handling strings, timestamps, distances and XML in flight data."""
