"""Reports on issuance, license terms and locations, plus summaries that are cheap to compute at scale."""
