"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

Operators take a DataFrame with ``doc_id`` and ``text`` unless noted otherwise. Every row is a
document, even if its id is null or duplicated. Nothing else in the library imports this package.
"""
