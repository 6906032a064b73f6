"""Operators that turn a document corpus into language-model training data.

Every operator takes DataFrames and its parameters and returns a DataFrame;
:mod:`orderlens.llm.queries` applies them to a folder of tables.
"""
