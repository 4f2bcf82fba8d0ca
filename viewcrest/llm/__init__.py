"""Operators that turn a web crawl into training data for language models.

They take a DataFrame of documents with at least the columns `doc_id` and `text`. Unless documented
otherwise:

- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- text is never truncated, regardless of length;
- every row is a separate document, even if its `doc_id` is null or the row is a duplicate;
- empty input produces an empty result with the usual schema;
- extra columns are allowed. A result column overwrites an input column of the same name, and the
  `drop_...` filters return their input columns unchanged.

Nothing else in the library depends on this package.
"""
