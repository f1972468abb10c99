"""Reports on online orders, customers and products."""
