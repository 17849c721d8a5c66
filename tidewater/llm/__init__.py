"""Operators that prepare text for language-model training.

Each module holds one operator as a function from DataFrame to DataFrame;
``reports`` applies them to the tables of a folder. Nothing else in the
library imports this subpackage.
"""
