"""Training-data operators: filtering, de-duplication, redaction, tokens and sharding of text corpora."""
