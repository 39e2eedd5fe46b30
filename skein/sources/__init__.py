"""Readers for raw line tables and text folders, and the result-table sink."""
