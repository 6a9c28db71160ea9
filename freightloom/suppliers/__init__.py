"""Supplier performance and dependency analytics."""
