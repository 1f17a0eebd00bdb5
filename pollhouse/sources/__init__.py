"""Readers and writers: tables, files, the catalog and relational databases."""
