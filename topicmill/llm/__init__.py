"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and sharding.

Documents are DataFrames with a string ``text`` column and, where a row identifier is needed, an
integer ``doc_id``. Operators that add columns preserve all input rows, including duplicates, and
pass other columns through. An input column with the same name as an added column is overwritten.

Each text is processed in full, so a task's memory usage is proportional to its longest text.
"""
