"""Per-station transformations, windows and aggregates."""
