"""Domain-agnostic model fitting, scoring and evaluation on MLlib."""
