"""Training data preparation for language models: filtering, deduplication, mixing and tokenisation.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

- Documents have the schema `(doc_id, text, ...)`. Null text is treated as an empty string, and
  invalid UTF-8 is replaced with U+FFFD. Texts are always processed in full.
- Words are delimited by ASCII whitespace: space, tab, LF, VT, FF and CR.
- Extra columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
