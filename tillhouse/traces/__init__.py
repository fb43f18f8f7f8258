"""Debugging traces that apply individual transformations to the real feeds.

When a silver value looks wrong, a trace shows a single rule's output and row count for each
distinct raw value. DataFrame operators can be run in isolation in the same way.
"""
