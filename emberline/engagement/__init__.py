"""Engagement prediction for forum posts."""
