"""Operators for preparing language-model training data: filtering, scoring, near-duplicate
removal, mixing, packing, sharding, counting and search over document tables."""
