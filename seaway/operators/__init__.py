"""DataFrame-to-DataFrame operators over report tables."""
