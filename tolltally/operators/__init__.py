"""DataFrame -> DataFrame steps of the billing pipeline."""
