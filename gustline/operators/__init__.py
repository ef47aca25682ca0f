"""DataFrame-to-DataFrame transformations.

Operators never publish tables, and the current date is always passed as an argument. Those that
iterate or reuse an intermediate result materialize it in the shared directory.
"""
