"""Tables maintained incrementally from batches of the order item change log."""
