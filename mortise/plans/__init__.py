"""Join planning: join types, join keys, size estimates and skew handling."""
