"""Text corpus preparation for language model training: filter, deduplicate, mix, pack and shard.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Most return their input rows
with result columns added. A result column overwrites any input column of the same name; all other
columns pass through unchanged. Texts are never truncated, regardless of length, and empty input
produces empty output.
"""
