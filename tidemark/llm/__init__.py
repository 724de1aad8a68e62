"""Preparing text and vector corpora for language-model training: filters,
near-duplicate detection, mixing, token counting, token stores and packing."""
