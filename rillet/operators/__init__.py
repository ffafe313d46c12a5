"""DataFrame operators: each takes and returns a DataFrame and works on batch input.

Stateless operators also work on streaming frames; ordered operators have
streaming forms in ``rillet.streaming``.
"""
