"""Text corpus preprocessing for language-model training: filtering, deduplication, scoring, packing and sharding."""
