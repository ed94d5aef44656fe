"""Spark operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents, web pages or chat
turns; ``queries`` binds them to a folder of Parquet tables.
"""
