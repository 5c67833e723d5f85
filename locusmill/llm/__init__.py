"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame and return it with result columns added. A result column
overwrites an input column of the same name, and all other columns pass through. Nothing outside this package
depends on it.
"""
