"""Preparing text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text``
and any further columns) or a table of web pages. Nothing outside this
package imports it.
"""
