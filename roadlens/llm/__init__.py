"""Preparing text for language-model training: filtering, deduplication,
decontamination, scoring, mixing and formatting of large document tables.

Each module holds one operator over DataFrames with its own parameters;
``jobs`` applies them to a folder of tables.
"""
