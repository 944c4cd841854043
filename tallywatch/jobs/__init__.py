"""Scheduled batch jobs. Each takes a source and a target and is safe to retry."""
