"""Operators that turn raw text, web pages and embeddings into training data for language models.

Documents have ``doc_id`` and ``text`` columns. Unless an operator says otherwise, null text is treated
as empty, a *word* is a run of characters other than ASCII whitespace, duplicate rows are separate
documents, and an output column replaces an input column of the same name. ``jobs`` runs the
operators on a folder of tables. Nothing else in the library depends on this package.
"""
