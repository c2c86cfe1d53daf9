"""Models trained on warehouse data. Each is evaluated on held-out data where possible."""
