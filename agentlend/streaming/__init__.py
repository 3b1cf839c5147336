"""Structured Streaming jobs over the sales feed, snapshots, bureau extract and limits."""
