"""Spark analytics for monthly employment time series.

The package turns an agency's long table of monthly observations, its series
catalogue and its small lookup tables into coverage audits, labelled extracts,
summaries, shares, ratios, reconciliations and parsed fields.  Every job is a
chain of DataFrame transformations, so Catalyst plans it and the cluster runs it.

Layout:

* ``sources``   - reading the delivered tables and raw delivered text lines.
* ``functions`` - column expressions: key normalisation, labels, dates,
  exact rounding and the field parsers.
* ``operators`` - reusable DataFrame steps: size-checked broadcasts, the
  labelled series dimension, per series-year value moments, latest-vintage
  merges and table sinks.
* ``plans``     - the analyses, each as a DataFrame function plus a
  ``run_*`` job that reads a folder of tables.
* ``streaming`` - the continuous variants built on Structured Streaming.
"""

__version__ = "0.1.0"
