"""DataFrame operators: ranking, credits, data quality, sketches and the feed."""
