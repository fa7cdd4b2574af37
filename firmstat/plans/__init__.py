"""Runnable jobs and the monthly rebuild-and-publish pipeline."""
