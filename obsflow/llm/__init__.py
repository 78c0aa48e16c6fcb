"""Operators for preparing text corpora for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions and the job that
applies it to a table folder.  Nothing outside this subpackage imports it.
"""
