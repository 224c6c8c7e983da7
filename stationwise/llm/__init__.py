"""Preparation of text corpora for training language models, as Spark jobs.

Every operator takes DataFrames and returns a DataFrame. Steps whose result is
needed more than once are written to the session's shared checkpoint folder and
read back, so a lost executor never forces a restart from the beginning.
"""
