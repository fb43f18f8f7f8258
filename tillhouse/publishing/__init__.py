"""Publish tables to consumers as a star schema, co-bucketed tables or a single audited release."""
