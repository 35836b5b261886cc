"""Jobs on the archive of scraped quotes: type conversion, replay and data quality checks."""
