"""Dataset-agnostic relational operators that take and return DataFrames."""
