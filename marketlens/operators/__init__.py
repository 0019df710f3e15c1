"""DataFrame-to-DataFrame operators of the listings lake, one module per layer."""
