"""DataFrame transformations for the event catalog, matching, ranking and graph algorithms."""
