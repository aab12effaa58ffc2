"""Operators that prepare text for language-model training: archives, quality
rules, duplicates, benchmark leaks, personal data, tokens and shards.

Nothing outside this package imports it.
"""
