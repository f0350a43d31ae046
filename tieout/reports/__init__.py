"""Read-only reports on sheets, batches and stored tables."""
