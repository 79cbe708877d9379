"""Generic DataFrame operators with no license- or owner-specific logic."""
