"""Models trained on archive records and posts."""
