"""DataFrame operators of the feed-to-warehouse work."""
