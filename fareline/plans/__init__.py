"""Composed reports and the runnable jobs."""
