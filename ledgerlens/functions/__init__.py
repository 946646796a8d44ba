"""Column expressions and distributed helpers: ordering, quantiles, histograms."""
