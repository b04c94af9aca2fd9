"""Building blocks that keep every task small, whatever the size or skew of the data."""
