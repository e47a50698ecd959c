"""Ingest and analysis of mutual-fund NAV quote feeds on Spark."""
