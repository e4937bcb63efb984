"""DataFrame -> DataFrame steps. Each takes and returns a DataFrame so steps chain with ``DataFrame.transform``."""
