"""Jobs on the history table."""
