"""Text corpus preprocessing for language-model training: deduplication, filtering, scoring and tokenisation.

The operators take documents with the columns ``doc_id`` (an integer) and ``text``, and handle edge cases as follows:

* Null text is treated as an empty string, and invalid UTF-8 bytes decode to U+FFFD. Text is never truncated.
* A row with a null ID cannot be referenced in a result. Operators skip it, and filters drop it.
* Rows with the same ID are duplicate records of one document. Each operator documents how it counts them.
* Other columns are never read, so their names cannot collide. Filters (``drop_*``) pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
