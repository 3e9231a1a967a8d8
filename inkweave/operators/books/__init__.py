"""Operators that turn book lines into paragraphs, sentences, tokens and named entities."""
