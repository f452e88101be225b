"""Operators that prepare text for training language models.

They clean, deduplicate, mix, pack and store a corpus. Nothing else in the library depends on them.
"""
