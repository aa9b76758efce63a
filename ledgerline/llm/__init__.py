"""Operators for preparing language-model training text: language, duplicates, licences, quality, mixing, tokens."""
