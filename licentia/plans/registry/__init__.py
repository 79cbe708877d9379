"""Clean and merge licenses and owners."""
