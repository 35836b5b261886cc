"""Jobs on the collectors' snapshot files."""
