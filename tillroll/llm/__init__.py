"""Corpus preparation for language model training: scoring, filtering, deduplication and packing.

Operators take documents as a DataFrame with the columns ``doc_id`` and ``text``. They all follow these rules:

- Null text is treated as empty, and text is never truncated, regardless of length.
- Each row is treated as a separate record. ``doc_id`` is only passed through, so it may be null or non-unique, and
  duplicate input rows produce duplicate output rows.
- Extra columns may have any name. Reports ignore them; filters and rewrites pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
