"""Star-schema rental mart, desk-request processing and table mirroring on Spark.

The package turns the normalised tables of a film-rental business (patrons,
addresses, catalogue, copies and rentals) into a star-schema data mart, checks
it, answers summary and catalogue queries over it, applies logs of desk
requests (sign-ups, checkouts, returns) with one-at-a-time semantics, and keeps
mirrored copies of source tables current, in batch or from streams.

Sub-packages:

* ``sources``   -- declared schemas, reading source exports, mirroring.
* ``functions`` -- column expressions and key assignment shared by the jobs.
* ``operators`` -- the DataFrame-to-DataFrame jobs.
* ``plans``     -- end-to-end jobs over a folder of source tables, and the
  versioned publishing of the mart.
* ``streaming`` -- Structured Streaming jobs that reuse the batch jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
