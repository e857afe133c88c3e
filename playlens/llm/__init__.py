"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

A *document* is a row with ``doc_id`` and ``text``. A *word* is a run of characters other than ASCII whitespace.
Unless documented otherwise, all operators follow these rules:

* Null text is treated as empty, and an empty input produces an empty result.
* Documents are ordered by ``doc_id``, nulls last. Ties are broken by the hash of the text.
* Rows with the same id and text count as one document. Every duplicate row is returned, with the same result.
* Other columns pass through regardless of name, except that a result column overwrites one with the same name.
"""
