"""DataFrame transformations that are independent of the data source."""
