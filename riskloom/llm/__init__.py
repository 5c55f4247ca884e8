"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. They read no other
columns unless documented, so extra columns are safe regardless of name. Null text is treated as
empty. Words are delimited by ASCII whitespace. :mod:`riskloom.llm.jobs` applies the operators to a
directory of tables. Nothing else in the library depends on this package.
"""
