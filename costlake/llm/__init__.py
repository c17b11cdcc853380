"""Text corpus preparation for language model training: filter, deduplicate, encode and shard.

*Documents* are a DataFrame with an integer ``doc_id`` and a ``text`` column. Every operator treats
null text as empty, processes texts without truncation and returns an empty result for empty input.
Reports return only ``doc_id`` and their own columns. Filters preserve all input columns,
regardless of their names.
"""
