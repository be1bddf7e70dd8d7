"""Domain-agnostic DataFrame transforms.

Each transform is designed to distribute its work even when the data is heavily skewed toward one key.
"""
