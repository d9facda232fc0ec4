"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing."""
