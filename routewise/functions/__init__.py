"""Column-level functions: calendar parts, cyclical encodings, labels, bins."""
