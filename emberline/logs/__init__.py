"""Phone log analytics: four line parsers, and counts by time, level, tag and process."""
