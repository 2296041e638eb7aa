"""Column expressions: value parsing, flags, ordinals, labels and bands."""
