"""Preparation of language-model training data: filtering, de-duplication, search, mixing, packing and sharding."""
