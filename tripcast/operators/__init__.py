"""DataFrame-to-DataFrame building blocks. Column names are arguments."""
