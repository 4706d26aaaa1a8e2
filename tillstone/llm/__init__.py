"""Prepare a text corpus for language-model training: extract, filter, deduplicate, tokenize."""
