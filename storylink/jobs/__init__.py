"""Batch jobs that read from paths and write to paths, topics or databases."""
