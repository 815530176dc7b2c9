"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a plain DataFrame interface; ``queries`` applies them to
the tables of a folder.  The rest of the library does not depend on this subpackage.
"""
