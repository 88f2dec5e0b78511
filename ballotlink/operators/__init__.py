"""Domain-agnostic DataFrame operators that take columns, keys and rules as arguments."""
