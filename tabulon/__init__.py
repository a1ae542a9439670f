"""tabulon: batch analytics and tabular machine learning on Spark.

The library cleans retail sales and loads them into a keyed table, stores and
exports model scores, measures ranking quality (precision at K, ROC area),
profiles tables, prepares text and vector features, and trains, cross-validates
and explains linear and random-forest models.  Everything is expressed with the
DataFrame, Spark SQL, Structured Streaming and ``pyspark.ml`` APIs so that Spark
plans, partitions and shuffles the work.

Layout:

* ``tabulon.sources``   readers, writers, run folders and the keyed table
* ``tabulon.functions`` column expressions (line totals, dates, tokens, slots)
* ``tabulon.operators`` DataFrame operators (ranking, evaluation, profiling)
* ``tabulon.ml``        feature encoding, forests, tuning and regression
* ``tabulon.plans``     end-to-end jobs over a folder of Parquet tables
* ``tabulon.streaming`` incremental versions of the file-driven jobs
"""

__version__ = "0.1.0"
