"""leadflow: lead intake, delivery and retry tracking as Spark jobs.

The package turns the work of a lead-intake service and its retry job into
set-based DataFrame operators:

* ``sources``   – declared-schema table readers, the failure-queue source and
  sink, and the snapshot store behind the tracking table.
* ``functions`` – column expressions (trimming, query-string lookup, client-id
  decryption) and the few vectorised Python helpers that strict JSON needs.
* ``operators`` – the building blocks: envelope parsing, tracking merges, retry
  classification, token issuance, authorisation, routing and reports.
* ``plans``     – whole jobs over a folder of tables: the retry pass, the intake
  job and the token service.
* ``streaming`` – Structured Streaming versions of the jobs.
"""

__all__ = ["schemas"]
