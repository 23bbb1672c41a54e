"""Prepare LLM training data from a corpus: extraction, filtering, deduplication, tokenization and packing.

All operators handle edge cases consistently:

- They return one row per input row (one per segment for packing), so empty input produces empty output.
- Null text is treated as an empty string.
- A document is identified by its ID and text. Rows that match on both are duplicates and get the same result.
  Rows that share only an ID are distinct documents, ordered by text hash.
- Null IDs are preserved in the output and sort last.
- They select only the columns they need, so extra input columns cannot collide with internal ones.
- A passthrough column whose name is reserved by the operator is renamed to ``input_<name>``.
"""
