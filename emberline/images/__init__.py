"""Image processing for a table of downloads: storage, pixel statistics, feature extraction and labelling."""
