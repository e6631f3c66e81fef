"""Text enrichment: lexicon scores, trained scorers, embeddings and topics."""
