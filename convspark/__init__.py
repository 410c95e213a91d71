"""convspark: conversion analytics on search-ad click logs, as Spark jobs.

The package turns a raw click log into model-ready tables (point-in-time
counts, Bayesian-smoothed conversion rates, user activity, query-to-item
matches and encodings), and samples, trains, calibrates, blends and evaluates
conversion models with DataFrame operators and MLlib.

Layout:
    sources    reading click tables, writing submissions and text exports
    functions  column expressions (time parts, category paths, hashing, losses)
    operators  DataFrame -> DataFrame jobs (history rates, activity, vocabularies,
               ranking, encoders, score handling, reports)
    models     MLlib-based cross-fitting, boosted trees, cascades, autoencoder
    plans      end-to-end jobs that read a folder of tables and return a DataFrame
    streaming  Structured Streaming versions of the ingest and counting jobs
"""

__all__ = ["sources", "functions", "operators", "models", "plans", "streaming"]
