"""tolltally: telephone-call billing analytics on Spark.

The library turns a feed of tagged call tickets into priced calls, error
records and exact per-client daily totals, in batch and in Structured
Streaming. Every operator is a plain DataFrame (or Column) function, so the
batch jobs and the streaming ``foreachBatch`` handlers share one code path.

Packages:

* ``functions``  Column expressions: ticket decoding, keys, dates, money, JSON.
* ``sources``    Table readers, stream readers, connectors and sinks.
* ``operators``  DataFrame -> DataFrame steps: routing, rating, dedup,
                 rollups, keyed tables, reports.
* ``plans``      Whole jobs over a data folder, one function per job.
* ``streaming``  Micro-batch jobs built on the same operators.
"""

__version__ = "0.1.0"
