"""gurney: panel time-series analytics on Spark.

Daily counts reported by many sites are extracted from archived HTML bulletins,
audited, deduplicated, rolled up into per-capita regional rates, and analysed
(thresholds, autocorrelation, spectra, densities, a Bayesian seasonal AR(1)
model, residual diagnostics and map layers). Every operator is a function from
DataFrames to DataFrames, so plans stay lazy and Catalyst optimises them whole.
"""

__version__ = "0.1.0"
