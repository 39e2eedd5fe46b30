"""Keyed DataFrame -> DataFrame operators.

Each operator takes the key columns of its instances (``by``) so that one Spark job handles
every file, grid or network of a table at once.
"""
