"""Cost, demand and capacity forecasts. Facts are aggregated per series first, then all series are fitted at once."""
