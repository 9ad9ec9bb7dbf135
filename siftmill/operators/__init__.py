"""Operators that take DataFrames and return DataFrames or small fitted state."""
