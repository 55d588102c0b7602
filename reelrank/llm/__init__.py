"""Preparing text corpora for language-model training.

Every module holds one operator on a table of documents (``doc_id``,
``text`` and, where it says so, ``source`` or ``lang``).  Operators read the
columns they name and ignore any other column; they return a new DataFrame.
``queries`` applies each of them to a folder of tables.
"""
