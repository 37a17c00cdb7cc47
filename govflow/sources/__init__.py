"""Readers for landed tables and writers for side outputs."""
