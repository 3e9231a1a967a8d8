"""Readers for tables and text feeds, and storage for results."""
