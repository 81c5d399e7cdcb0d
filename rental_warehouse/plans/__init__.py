"""End-to-end jobs: each reads the feeds under a data folder and returns a DataFrame."""
