"""Column expressions and code tables of the register."""
