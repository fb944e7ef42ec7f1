"""Readers and writers for tables, record files, split folders and term lists."""
