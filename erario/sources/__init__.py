"""Sources: stored tables, landing files, ZIP archives and locale CSV filings."""
