"""Readers and writers: text files, partitioned tables, the catalog and relational databases."""
