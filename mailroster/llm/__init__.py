"""Prepare a text corpus for language model training: filtering, deduplication, mixing and tokenisation.

Operators read ``doc_id`` and ``text``, and some also read ``lang`` and ``source``. Those that filter or rewrite
documents pass all other columns through; those that compute document features pass through the columns in ``keep``.
No column names are reserved: an output column overwrites any input column with the same name.
"""
