"""Friend graph operators: edge cleaning, recommendations, local structure and global metrics."""
