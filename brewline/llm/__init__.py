"""Text corpus preparation for language model training: identify, deduplicate, scan, mix and shard.

Every operator takes a DataFrame with ``doc_id`` and ``text``. ``corpus`` defines the shared rules for
edge-case rows, and ``queries`` applies each operator to a data directory. The rest of the library
does not depend on this package.
"""
