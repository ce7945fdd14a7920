"""sparkyard: Spark DataFrame jobs for a movie-ratings site and its side workloads.

The package is organised by what the code does:

* ``sources``   readers for the raw inputs (delimited text, adjacency lists, logs)
                and writers for delimited output.
* ``functions`` column expressions: tokenisers, unit conversions, log-line fields.
* ``operators`` reusable DataFrame operators: ranked top-k, distributed row
                numbering, co-rating similarity, breadth-first search, connected
                components, keyed merges, heavy-hitter sketches.
* ``plans``     the jobs themselves, one function per report, each taking input
                DataFrames and returning a DataFrame; ``*_job(spark, data_dir)``
                wrappers read the Parquet tables from a folder.
* ``streaming`` Structured Streaming jobs over arriving log files and the
                ratings feed.

Every operator works on the caller's session and leaves its configuration alone.
"""

__version__ = "0.1.0"
