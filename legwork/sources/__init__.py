"""Readers for input tables, control sheets, saved answers and the search service."""
