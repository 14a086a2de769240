"""Prepare a text corpus for language model training: filter, deduplicate, mix, encode and store."""
