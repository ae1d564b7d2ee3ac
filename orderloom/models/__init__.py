"""Models trained on the order history: predictions, segments, recommendations and forecasts."""
