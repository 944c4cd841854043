"""Corpus preprocessing for language model training: filtering, deduplication, tokenization and file I/O.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless noted otherwise,
null text is treated as empty, ids may be null or duplicated, each input row produces one output row,
and empty input produces an empty result. Reports ignore extra columns; filters pass them through.
"""
