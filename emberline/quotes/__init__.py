"""Quotes feed: extraction from crawled pages, archiving, sentiment analysis and live metrics."""
