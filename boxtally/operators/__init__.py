"""DataFrame-to-DataFrame transformations that neither read source data nor write tables."""
