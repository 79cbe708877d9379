"""Business ownership analysis: individual owners, holding companies and name variants."""
