"""Reports on news and posts, implemented as DataFrame transformations."""
