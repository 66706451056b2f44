"""Prepare text corpora for language-model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in Barloom imports this package, and it is the only one that requires the ``llm`` extra.
"""
