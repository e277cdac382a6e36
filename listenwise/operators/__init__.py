"""DataFrame -> DataFrame steps of the cohort and campaign analytics."""
