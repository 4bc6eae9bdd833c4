"""Preparation of text corpora for language-model training: filtering, near-duplicates, packing."""
