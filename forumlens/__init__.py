"""forumlens: Spark jobs that collect, store and report on community forum posts.

The package follows the life of a post record:

* ``sources``    -- readers and writers for listing snapshots, the message log,
                    the keyed post table and its cell export.
* ``functions``  -- column expressions (JSON decoding, integer text, tokens, hosts).
* ``operators``  -- DataFrame -> DataFrame transforms shared by batch and streaming.
* ``streaming``  -- Structured Streaming jobs: collector, ingest, live reports, feeds.
* ``plans``      -- named jobs that read the stored tables and run the operators.
"""

__version__ = "0.1.0"
