"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame of documents or web pages. Nothing else in
fuelgrid imports this subpackage.
"""
