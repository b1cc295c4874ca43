"""Operators that prepare a text corpus for training language models.

A documents table requires ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` where an
operator specifies it. Extra columns are allowed. Operators that return documents pass them through
unchanged, except that output columns overwrite input columns of the same name.

This package imports shared helpers from the rest of the library, which never imports it.
"""
