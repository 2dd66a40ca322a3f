"""Column functions: number formatting, labels, signals and scores, all built-in Spark expressions."""
