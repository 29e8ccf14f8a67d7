"""DataFrame transformations over multiple time series."""
