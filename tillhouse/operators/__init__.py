"""Generic DataFrame operators with no purchase-specific logic."""
