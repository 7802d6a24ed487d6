"""Preparation of language-model training data from crawled text tables.

Each module holds one operator on DataFrames; ``jobs`` reads the tables of a
folder and runs one operator with production parameters. The operators work on
tables of ``documents`` (doc_id, text, lang, source, n_chars), ``pages``
(page_id, url, html), ``embeddings`` (vec_id, embedding) and ``labels``
(doc_id, quality, toxic).
"""
