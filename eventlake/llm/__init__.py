"""Text corpus preparation for language-model training: filter, deduplicate, score, mix and tokenize.

The rest of the library doesn't depend on this package.
"""
