"""Link social-media posts to the news events they cite, using Spark batch and streaming jobs."""

__version__ = "0.1.0"
