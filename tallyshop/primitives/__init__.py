"""General building blocks that stay parallel on skewed data. They know nothing about shops."""
