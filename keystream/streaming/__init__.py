"""Structured Streaming forms of the jobs: checkpointed queries over landed topic folders."""
