"""Preparation of text corpora for training language models.

Each module holds one operator as functions from DataFrames to a DataFrame:
quality and toxicity scores, repeated-passage removal, near-duplicate
detection for texts and vectors, personal data, corpus likelihoods, mixing of
sources and packing of token sequences. ``jobs`` runs them over a folder of
tables. Heavy intermediate results go to the folder that
``spark.checkpoint.dir`` names, so a lost executor costs a task, not the job.
"""
