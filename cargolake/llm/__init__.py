"""Operators that prepare a text corpus for training language models.

They take document DataFrames with an integer ``doc_id`` and a ``text`` column. Some also need
``lang`` or ``source``. Unless an operator documents otherwise:

* null text is treated as an empty string, and a null language or source as a distinct value;
* ids may be null or duplicated, and every input row gets its own result;
* text is never truncated, regardless of length;
* empty input returns an empty DataFrame with the usual schema;
* other columns are never read, and pass through unchanged in operators that return documents.
"""
