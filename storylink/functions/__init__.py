"""Column expressions shared by every job: timestamps, field formats, links, text and JSON."""
