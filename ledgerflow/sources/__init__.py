"""Inputs: stored tables, the landing tree, delimited text, ZIP archives, workbooks, index pages."""
