"""E-commerce clickstream analytics: sales metrics, customer segmentation and recommendations."""
