"""carelake: a Spark-native engine for multi-site clinical extracts.

The package lands raw extract files, cleans and aligns each dataset, merges
patients across sites, builds one record per patient, and derives lab,
diagnosis, variant and note summaries, anomaly tables and data-quality
reports.  Every operator is a lazy ``DataFrame -> DataFrame`` function or a
``Column`` builder; Spark plans, partitions and shuffles the work.
"""

__version__ = "0.1.0"
