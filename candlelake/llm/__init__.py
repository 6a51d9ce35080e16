"""Prepare text corpora for language model training. See README.md in this directory.

Operators read their input by column name (``doc_id``, ``text``, ``url`` and so on). Those that add
columns overwrite any input column of the same name and pass all others through, regardless of name.
"""
