"""Models trained on sales and orders and evaluated on holdout data."""
