"""Execution utilities: checkpointing, partitioning, concurrent jobs and multi-output results."""
