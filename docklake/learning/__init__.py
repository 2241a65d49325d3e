"""Models trained on the snapshots: station clustering, availability forecasting and empty-station risk."""
