"""Corpus preparation for language-model training: cleaning, deduplication,
scoring and packing of large document tables, one module per operator."""
