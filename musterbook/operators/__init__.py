"""Domain-agnostic DataFrame transformations.

Each is designed for skewed data, where one key may account for a third of all rows, and documents how it handles skew.
"""
