"""Text corpus preparation for language-model training: cleaning, deduplication, mixing and tokenisation.

Every operator takes a DataFrame of documents with at least an integer ``doc_id`` and a ``text`` column. The rest of
the library doesn't depend on this package. See ``README.md`` in this directory for an overview.
"""
