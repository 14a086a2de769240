"""Structured Streaming jobs: the producer, the consumer and the live trend trackers."""
