"""Text-corpus preparation: scoring, deduplication, cleaning, ordering and packing of training documents."""
