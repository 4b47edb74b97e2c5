"""Readers of the landed tables, reports over the landing listing, and file-system helpers."""
