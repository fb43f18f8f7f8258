"""Reports on sales, orders, customers and products."""
