"""Reports on customers, orders and products."""
