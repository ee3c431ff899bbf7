"""Operators that prepare text for training language models: extraction, filtering,
deduplication, decontamination, chat records, mixing and sharding."""
