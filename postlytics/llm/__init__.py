"""Preparation of text for language-model training: filters, deduplication, packing, archives."""
