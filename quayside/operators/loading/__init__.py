"""Validate files against a table schema, and load a feed by appending, replacing or merging."""
