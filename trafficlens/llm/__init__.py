"""Preparation of training text: quality, duplicates, language, mixing, sharding and tokens."""
