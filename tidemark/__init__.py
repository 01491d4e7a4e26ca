"""tidemark: file-inventory and snapshot reconciliation on Spark.

Directory listings of image shares arrive as tables of entries plus a marker per
complete listing.  tidemark turns them into typed product records, keeps the
newest file per product and reconciles a catalog table with each snapshot,
either as a mirror (insert, update, delete) or as a "last seen" upsert.

Subpackages:

* ``functions``  column expressions (name splitting, numeric stems, local time)
* ``sources``    declared-schema table readers and the directory scanner
* ``operators``  DataFrame -> DataFrame building blocks (dedup, merge, touch, replay)
* ``sinks``      staging, versioned all-or-nothing publishing, JDBC, file purge
* ``plans``      complete jobs over the listing tables, one function per job
* ``streaming``  Structured Streaming drivers that apply markers as they arrive
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
