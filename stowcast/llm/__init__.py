"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and store.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. They read no other columns unless
documented, and treat null text as an empty string. The rest of stowcast does not depend on
this package.
"""
