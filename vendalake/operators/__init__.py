"""DataFrame-to-DataFrame steps. Each takes and returns a DataFrame and stays lazy."""
