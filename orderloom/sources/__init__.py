"""Readers and writers for delivered text files, columnar datasets, catalog tables and SQL databases."""
