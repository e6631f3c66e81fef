"""Product review analytics: cleaning, rankings, sentiment analysis and suspicious review detection."""
