"""Preparing language-model training data: quality rules, near-duplicate
joins, mixing, packing, sharding, token stores, web archives, scoring and
conversation building, each as functions over DataFrames."""
