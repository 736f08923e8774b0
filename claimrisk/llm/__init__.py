"""LLM training data preparation: extraction, filtering, deduplication, decontamination and tokenization.

Operators take and return DataFrames; ``jobs`` applies them to the tables in a data directory. Unless documented
otherwise, an operator preserves all input rows and columns and adds its output columns, replacing any of the same name.
"""
