"""Models that learn from the catalogs or from known matches. Like operators, they take DataFrames."""
