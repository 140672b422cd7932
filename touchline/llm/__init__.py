"""Preparation of text corpora for language-model training: filters, duplicates, scoring and packing."""
