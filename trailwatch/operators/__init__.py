"""DataFrame-to-DataFrame steps. Every operator takes and returns DataFrames, so they
compose with ``DataFrame.transform``."""
