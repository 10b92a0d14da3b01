"""DataFrame -> DataFrame steps of the bar pipeline."""
