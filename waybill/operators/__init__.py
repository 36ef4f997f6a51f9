"""Domain-agnostic DataFrame operators that take columns and rules as arguments."""
