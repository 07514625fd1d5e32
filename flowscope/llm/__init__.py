"""Text-corpus operators: cleaning, filtering, de-duplication and tokenisation at scale.

Each module holds one operator as a DataFrame -> DataFrame function; ``jobs`` applies
them to a folder of tables. Nothing else in the library imports this package.
"""
