"""Spark batch and streaming jobs that compute hashtag trends from a feed of short posts."""

__version__ = "0.1.0"
