"""Gazetteer analytics: validation, spatial deduplication, population statistics and models."""
