"""Operators that prepare a text corpus for language-model training.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the jobs that run
them over a folder of tables.
"""
