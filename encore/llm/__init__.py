"""Preparing text corpora for language-model training: extraction, filtering,
de-duplication, decontamination, tokenization and archives."""
