"""Structured Streaming twins of the batch views, restartable from checkpoints."""
