"""DataFrame-in, DataFrame-out operations of the social and clustering jobs."""
