"""Incremental table updates for new files, change records and late-arriving rows."""
