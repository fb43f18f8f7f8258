"""Entity resolution for customer ids and product names."""
