"""Models trained on the forecast history and evaluated on held-out rows."""
