"""Operators that turn a crawled text corpus into training data: filters, near-copy removal, mixing, packing."""
