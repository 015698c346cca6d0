"""Readers, writers and storage utilities."""
