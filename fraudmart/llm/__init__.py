"""Text corpus preparation for LLM training: filtering, deduplication and packing."""
