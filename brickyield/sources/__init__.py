"""Data sources and sinks: tables, batch folders, topics and databases."""
