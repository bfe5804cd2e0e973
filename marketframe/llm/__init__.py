"""Text preprocessing for language-model training: filtering, deduplication, tokenization, packing.

Nothing else in the library imports this package. Its operators follow these conventions:

- A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty, and
  text is never truncated.
- An operator that adds columns preserves all input rows and columns. An input column with the same
  name as an added column is overwritten.
- Where order matters, documents are sorted by ``doc_id``, nulls last. Different texts with the same
  id are distinct documents, ordered by hash. Rows with the same id and text are duplicates of one
  document and get the same result.
- Empty input produces empty output, and results do not depend on how the input is partitioned.
"""
