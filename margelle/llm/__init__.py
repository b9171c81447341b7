"""Preparing text corpora for language-model training.

Every operator takes a documents table (`doc_id`, `text`, ...) and returns a
DataFrame; the jobs in `jobs` apply them to a folder of stored tables.
"""
