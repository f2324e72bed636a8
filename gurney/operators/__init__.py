"""DataFrame-in, DataFrame-out operators for panel time series."""
