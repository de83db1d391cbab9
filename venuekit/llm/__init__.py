"""Operators that prepare training text: filtering, deduplication, mixing,
sharding and tokenization. Nothing else in the library depends on them."""
