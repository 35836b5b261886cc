"""Reports on the quote topic's message log."""
