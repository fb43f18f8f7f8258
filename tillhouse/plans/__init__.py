"""The bronze, silver and gold layers, and the tables derived directly from them."""
