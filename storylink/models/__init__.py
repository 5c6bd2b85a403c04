"""Spark MLlib models trained on news and posts."""
