"""Jobs on the JSON data lake: cataloguing, SQL queries, repair and maintenance."""
