"""Column expressions that never raise on invalid data, regardless of ANSI mode."""
