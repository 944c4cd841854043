"""DataFrame-to-DataFrame transformations. None of them takes a path or reads the system clock.

Operators that reuse an intermediate result materialize it in the shared directory, so they run eagerly.
"""
