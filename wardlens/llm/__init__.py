"""Preparation of text corpora for language-model training.

Filtering is in ``toxicity`` and ``language_id``; deduplication in ``exact_dedup``, ``jaccard_join``
and ``embedding_dedup``; sizing and layout in ``token_counts``, ``mixing``, ``packing`` and
``sharding``; web archives in ``warc`` and ``fixity``. ``queries`` applies them to a directory of
tables.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Operators read only the
columns they declare, so inputs may contain extra columns with any name.
"""
