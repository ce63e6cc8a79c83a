"""What the operators do with one bounded batch of rows inside a task, in NumPy and Arrow."""
