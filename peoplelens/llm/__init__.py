"""Preparation of language-model training data: deduplication, scoring, filtering, privacy and tokenisation."""
