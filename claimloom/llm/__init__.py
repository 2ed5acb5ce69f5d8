"""Text corpus preprocessing for language-model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and share these conventions:

- Null text is treated as an empty string. Documents are processed in full, regardless of length.
- A word is a sequence of characters delimited by ASCII whitespace.
- Empty input produces an empty result with the usual output schema.
- Extra columns never affect an operator, regardless of their names. When an operator passes input columns
  through, its output columns overwrite any input columns of the same name.
- Randomness comes from seeded hashes of the data, so results are deterministic across reruns and task retries.

Each operator documents how it handles null and duplicate IDs.
"""
