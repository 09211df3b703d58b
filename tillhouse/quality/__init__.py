"""Reports on data quality issues and the effects of cleaning."""
