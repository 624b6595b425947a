"""Distributed building blocks.

Parsing and quarantine, positional numbering, per-set statistics and principal
components, gradient-descent and logistic fits, split assignment, partial-sum
reduction and per-group metrics. Each takes and returns DataFrames; none of them
gathers a data set in one task.
"""
