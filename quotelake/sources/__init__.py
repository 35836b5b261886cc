"""Sources and sinks for quotes: tables, topics, inboxes, the lake and the database."""
