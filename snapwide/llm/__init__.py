"""Operators for preparing text corpora for language-model training.

Each module holds one operator that works on any table with an id and a text
column. :mod:`snapwide.llm.queries` applies them to a folder of tables.
"""
