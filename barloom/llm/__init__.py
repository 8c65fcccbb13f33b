"""Text corpus preparation for model training: filtering, deduplication, scrubbing, counting and mixing.

Operators take a DataFrame with a ``text`` column and, where a row identifier is needed, an integer ``doc_id``.
``jobs`` runs each operator on a data directory. Nothing else in barloom depends on this package.
"""
