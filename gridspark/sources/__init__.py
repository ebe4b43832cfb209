"""Readers for the raw feeds and payload unnesting."""
