"""Spark analytics for a national company register.

Loads monthly snapshots of the register's archives into staging tables,
cleans them into a typed model of companies and establishments, checks their
quality, and computes openings, closures, cohort survival, sector and
regional breakdowns, exact median capital and rankings, all as DataFrame
functions that run on a Spark cluster and publish to Parquet.
"""
