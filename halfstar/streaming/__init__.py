"""Structured Streaming jobs over the delivered feeds.

Feeds land as files in a folder and are read in arrival order; every job
keeps its progress and state in a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating a line. Results do
not depend on how the lines were cut into micro-batches.
"""
