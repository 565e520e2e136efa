"""Operators that turn crawled text into training data: filters, scores, joins, mixing and search."""
