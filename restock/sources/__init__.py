"""Readers for the restock input tables and raw feed files."""
