"""DataFrame -> DataFrame steps of the loan pipeline."""
