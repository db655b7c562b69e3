"""Reusable DataFrame-in, DataFrame-out operators. All tolerate skew where one key holds most of the rows."""
