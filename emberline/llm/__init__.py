"""Preparation of training corpora for language models: filtering, deduplication, tokenisation and packing.

The rest of the library does not depend on this package.
"""
