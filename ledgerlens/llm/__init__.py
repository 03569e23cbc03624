"""Operators for preparing training corpora: filtering, deduplication, tokenising, archives."""
