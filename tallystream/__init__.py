"""tallystream: Spark jobs for JSON message topics, running counts, changelogs and CSV measures.

The package is organised by role:

- ``sources``: readers for CSV files, message topics, consumer-group positions and
  synthetic person records.
- ``functions``: column expressions for payload text, JSON fields and lenient numbers.
- ``operators``: DataFrame to DataFrame transforms (projections, aggregates, ranking,
  changelog compaction, ordered scans, de-duplication).
- ``streaming``: sinks, stream runners, live tables and the changelog upsert table.
- ``plans``: complete jobs that read a folder of tables and return a result DataFrame.
"""

from tallystream.schemas import CHANGELOG, DECODED, ENVELOPE, PERSON, PERSON_FIELDS

__all__ = ["CHANGELOG", "DECODED", "ENVELOPE", "PERSON", "PERSON_FIELDS"]
