"""Composed jobs, one function per published table."""
