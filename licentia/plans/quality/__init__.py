"""Data-quality checks for data lost or masked by cleaning and merging, and errors that structural validation misses."""
