"""Structured Streaming forms of the jobs: sources, keyed state and checkpointed sinks."""
