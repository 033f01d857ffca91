"""Core data operations, implemented as functions over DataFrames, file drops and tables."""
