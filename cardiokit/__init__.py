"""cardiokit: Spark DataFrame jobs for a binary heart-disease classifier.

The package cleans and profiles labelled clinical rows, makes reproducible
stratified splits, trains a feed-forward network and a support vector
machine across a cluster, tunes decision thresholds, evaluates and compares
models, and scores whole tables of requests with range checks, rule flags
and risk bands.

Layout:

* ``functions`` - column expressions and fixed presets (domains, ranges).
* ``sources``   - readers for the stored tables, spreadsheets and bundles.
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the scoring jobs.
"""

__version__ = "0.1.0"
