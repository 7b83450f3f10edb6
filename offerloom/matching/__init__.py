"""Silver layer: match bronze offers to the dimension tables."""
