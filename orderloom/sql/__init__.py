"""Read-only SQL over a warehouse."""
