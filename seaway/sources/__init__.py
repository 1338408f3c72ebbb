"""Readers of report feeds, stored tables and landing-folder listings."""
