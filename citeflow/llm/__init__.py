"""Preparing text for language-model training: filtering, deduplication, mixing, scoring, search and tokenizing."""
