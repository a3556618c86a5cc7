"""Text corpus preparation for language model training: filtering, deduplication, counting and packing.

Operators take a DataFrame with `doc_id` and `text`. A *document* is identified by both columns, so IDs may be
null or duplicated, and rows that match on both get the same result. Any other column, regardless of its name,
is ignored by reports and passed through unchanged by filters. Empty input produces empty output.
"""
