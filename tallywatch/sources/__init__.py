"""Readers and writers for the input tables, the mart, the outbox and the SQL warehouse."""
