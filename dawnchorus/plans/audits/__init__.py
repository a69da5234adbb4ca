"""Read-only reports on the quality and state of landed and stored data."""
