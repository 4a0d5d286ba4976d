"""File readers, writers and storage utilities."""
