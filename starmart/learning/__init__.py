"""Models trained on the star schema: segments, delivery predictions, weights and forecasts."""
