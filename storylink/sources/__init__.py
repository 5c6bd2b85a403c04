"""Data sources and sinks: raw files, topics, databases and stored tables."""
