"""Preparing text corpora for language-model training: one module per operator.

Operators take and return DataFrames; a module's ``*_report`` function applies
its operator to a whole table of a folder with production parameters.
"""
