"""Tables maintained incrementally from a stream of writes, with one transaction per micro-batch."""
