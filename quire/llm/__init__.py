"""Jobs that turn a raw text corpus into training data.

Each module holds one operator as functions on DataFrames; ``jobs`` applies the
operators to the tables of a folder. Nothing else in the library imports this
package.
"""
