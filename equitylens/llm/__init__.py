"""Preparation of training text: fingerprints, shards, deduplication, licence
scans, quality scores, tokens, packing and record files.

Every operator takes DataFrames and returns DataFrames; `jobs` applies each of
them to the tables of a data folder.
"""
