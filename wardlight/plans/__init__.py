"""Report functions that build DataFrames from the star schema without publishing them."""
