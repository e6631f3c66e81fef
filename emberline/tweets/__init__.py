"""Tweet sentiment: preprocessing, classifiers, streaming inference and dashboard metrics."""
