"""Column expressions for event time, hashtag text, JSON and Avro datums."""
