"""Readers for landed tables and writers for stored snapshot tables."""
