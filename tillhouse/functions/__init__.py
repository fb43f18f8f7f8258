"""Column expressions that never raise on malformed values, regardless of ANSI mode."""
