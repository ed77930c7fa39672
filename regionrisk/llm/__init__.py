"""Training-data operators: filtering, de-duplication, mixing, packing, search and archives for text corpora."""
