"""Per-coin price series and indicators."""
