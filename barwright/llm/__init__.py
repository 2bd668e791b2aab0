"""Text preprocessing for language model training: filtering, deduplication, redaction, formatting and packing.

A *documents* table has an integer ``doc_id`` column and a ``text`` column. Operators read only the columns they
specify, so extra columns with any names are allowed. Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- each input row produces one output row, even if it is a duplicate or has a null ID; empty input gives empty output;
- text offsets are zero-based and counted in code points, and end offsets are exclusive;
- texts are processed whole, so a task needs about 60 bytes of memory per character of its longest text.
"""
