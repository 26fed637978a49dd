"""Operators that turn a raw text collection into training data.

Each module holds one operator with its own DataFrame interface; ``queries``
applies them to the standard tables. Nothing else in the library imports this
subpackage.
"""
