"""Preparation of text corpora for language-model training.

Filters, deduplication, decontamination, scoring, mixing and search over tables
of documents, web pages and embeddings. Each module holds one operator with a
general interface and the function that applies it to a folder of tables.
"""
