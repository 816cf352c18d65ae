"""The analyses.

Each module holds DataFrame functions (tables in, result out), ``run_*`` jobs
taking ``(spark, source_dir)`` that read a folder of delivered tables, and
``*_SQL`` constants that restate each result in plain SQL for tests.

* ``coverage``  - counts per series-year, annual rows, yearly means and change.
* ``reshape``   - monthly and annual tables, month-end dates.
* ``summaries`` - labelled selections and summaries of the business industries.
* ``ratios``    - shares, ratios to the headline series, change between years.
* ``reconcile`` - tables compared with each other and the catalogue with its ids.
* ``fields``    - series id, title and address parsing.
* ``quality``   - duplicates, repeated keys, current vintage.
* ``loading``   - delivered data-file lines to typed observations.
* ``industries`` - monthly employment by industry: report, panel, downturns, checks.
* ``outline``   - the industry list as a tree, with all industries below each one.
* ``coherence`` - employment forecasts that add up along the industry list.
* ``review``    - suspect values, forecasts, a downloaded extract checked.
* ``upkeep``    - a release applied to the current values, the catalogue repaired.
"""
