"""Operators that prepare web pages and documents as language-model training data.

Each module holds one operator; ``queries`` applies them to stored tables. A document is a
row with at least ``doc_id`` and ``text``; a page has ``page_id``, ``url`` and ``html``.
"""
