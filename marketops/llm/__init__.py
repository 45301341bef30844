"""Preparing text corpora for language-model training: tokenizing, filtering, deduplicating and archiving."""
