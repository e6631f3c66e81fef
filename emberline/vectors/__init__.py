"""Jobs for embedding tables: dimensionality reduction and scoring with a user-supplied model."""
