"""Relational operators of the register: typed model, joins, aggregates, checks and reports."""
