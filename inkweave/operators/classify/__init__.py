"""Text classification: spam filtering, model evaluation, genre prediction and token tagging."""
