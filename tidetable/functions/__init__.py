"""Column expressions for missing values, dates, binning, rounding and tail probabilities."""
