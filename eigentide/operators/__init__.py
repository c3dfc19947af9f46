"""DataFrame operators for processing the raw write log, fitting components and applying them."""
