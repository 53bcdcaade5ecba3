"""Preparing text corpora for model training: cleaning, deduplication, tokens and packing."""
