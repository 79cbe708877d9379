"""Ingestion and auditing of the portal's CSV downloads and paginated JSON responses."""
