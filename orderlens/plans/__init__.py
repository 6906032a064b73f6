"""Runnable reports and jobs over a folder of base tables."""
