"""Structured Streaming jobs that read a landing folder and resume from their checkpoints."""
