"""DataFrame -> DataFrame steps of the warehouse jobs."""
