"""DataFrame transformations and training loops. Nothing in this package takes a file path."""
