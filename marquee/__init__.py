"""marquee: Spark-native cleaning, linking, featurization and classification
of dirty movie-rating data.

Sub-packages:

* ``functions`` - Column -> Column building blocks (text keys, flags, draws).
* ``sources``   - declared schemas and readers/writers for tables and files.
* ``operators`` - DataFrame -> DataFrame cleaning, linking, credit and
  profiling operators.
* ``models``    - splits, classifiers, tuning and evaluation on Spark ML.
* ``plans``     - the end-to-end jobs, each a function of (spark, data folder).
* ``streaming`` - incremental versions of the ingest, count and scoring jobs.
"""
