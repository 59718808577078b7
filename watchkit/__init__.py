"""watchkit: watch-history analytics and implicit-feedback recommendation on Spark.

Subpackages:

* ``sources``   - raw text and tables to typed, validated DataFrames; writers
* ``functions`` - reusable column expressions (parsing, hashing, vectors)
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - whole jobs over the raw tables
* ``streaming`` - the same counts and upserts as Structured Streaming jobs
"""

__version__ = "0.1.0"
