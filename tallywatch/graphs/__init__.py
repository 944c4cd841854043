"""Algorithms on the sender-to-receiver messaging graph.

Messages are aggregated into edges once, joins on hub accounts are salted, and every iterative
algorithm truncates its lineage by checkpointing to the shared directory.
"""
