"""Text preprocessing for language models: archiving, extraction, filtering, deduplication, mixing and tokenisation.

The operators take and return DataFrames; :mod:`legwork.llm.queries` applies them to a directory of tables.
Unless documented otherwise, an operator treats null text as an empty string, returns an empty DataFrame for empty
input, and overwrites any input column with the same name as a column it adds.
"""
