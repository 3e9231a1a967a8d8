"""A TF-IDF index over `(doc_id, text)` documents and the search operators built on it."""
