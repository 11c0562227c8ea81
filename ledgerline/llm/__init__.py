"""Preparing text collections for language-model training: filters, deduplication, mixing, encoding."""
