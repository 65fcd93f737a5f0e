"""Operators that prepare a text corpus for training a language model.

They filter, deduplicate, scan, count and pack documents. The package builds on the library's
shared helpers, and nothing else in the library depends on it.
"""
