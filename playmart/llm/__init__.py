"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or pages; ``queries``
applies them to a data folder.  Nothing else in the library imports this
package.
"""
