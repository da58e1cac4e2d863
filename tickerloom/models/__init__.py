"""Models trained on prices, broker records and revenue."""
