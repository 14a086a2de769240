"""Data sources and sinks: the feed, topics, the archive and stored tables."""
