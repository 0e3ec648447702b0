"""Training-data operators: filtering, deduplication, redaction, mixing, packing and search of text corpora."""
