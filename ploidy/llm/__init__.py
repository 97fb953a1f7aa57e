"""Operators for preparing training text: filtering, de-duplication, tokenization and storage."""
