"""tidewater: batch and streaming analytics for text, access logs, price series and link graphs on Spark.

Layout:

* ``tidewater.functions``: column expressions (tokenizers, log parsing, line splitting);
* ``tidewater.sources``: readers that turn raw inputs into typed DataFrames, and text sinks;
* ``tidewater.operators``: DataFrame-to-DataFrame analytics;
* ``tidewater.plans``: the queries over a data folder, and standalone jobs;
* ``tidewater.streaming``: Structured Streaming versions of the incremental queries.
"""

__version__ = "0.1.0"
