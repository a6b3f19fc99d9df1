"""Preparing language-model training text: filtering, deduplication, mixing and output formats."""
