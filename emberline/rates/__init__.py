"""Analytics for mortality rates per 100,000 people, by country or reporting area."""
