"""Jobs that prepare a text corpus for language-model training.

Each module holds one operator with its own interface; ``jobs`` applies the operators to the
tables of a folder. Operators accept NULL in any column, empty tables and extra columns.
"""
