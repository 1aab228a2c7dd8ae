"""cinelake: a Spark-native film-catalogue data lake.

The library lands catalogue and per-film API responses, cleans them, and
shapes them into a dimensional model (film dimension, genre bridge,
provider dimension and film-provider bridge), plus the quality reports and
analytics a data team runs on top.  Every job is a declarative DataFrame
plan; Python runs inside tasks only where a built-in operator cannot
express the work.

Layout:

* ``sources``   - readers, sinks and catalog registration
* ``functions`` - reusable column expressions
* ``operators`` - relational building blocks, sketches, graph and text
  similarity operators
* ``plans``     - the jobs: each takes a session and the lake folder and
  returns the published result as a DataFrame
* ``streaming`` - Structured Streaming jobs over landed responses
"""

__version__ = "0.1.0"
