"""lakeledger: Spark jobs that load, refine, publish and monitor insurance valuation results.

The package is organised by the stage of the pipeline:

* ``sources``   - landing-area listing and routing, file readers, row validation (raw layer)
* ``functions`` - column expressions shared by the jobs (money, ratios, CSV fields, times)
* ``operators`` - DataFrame -> DataFrame transforms (enrichment, summaries, publication, reports)
* ``streaming`` - standing loads and incremental refreshes on Structured Streaming
* ``plans``     - end-to-end jobs that read named input tables and return one result each
"""

__version__ = "0.1.0"
