"""Query plan helpers shared by all operators: staging, skew joins, ranking and row numbering."""
