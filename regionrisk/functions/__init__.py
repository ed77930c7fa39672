"""Column-level helpers: cell parsing, key normalisation, severity bands and ordered sums."""
