"""Incremental merges that update stored tables by rewriting only the data a load can affect."""
