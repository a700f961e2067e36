"""Text preprocessing for LLM training: extraction, filtering, scoring and sequence packing."""
