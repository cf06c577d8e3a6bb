"""quire: Spark-native analytics for booked-session logs and questionnaire exports.

Two workloads share one library:

* ``quire.plans.activity`` analyses a mentoring site's bookings (growth, load,
  gaps between sessions, cancellations, rankings).
* ``quire.plans.survey``, ``quire.plans.scores`` and ``quire.plans.prepare``
  profile, clean and summarise a wide questionnaire export.

Every job is a lazy ``DataFrame -> DataFrame`` composition of built-in Spark
operators, so Catalyst pushes filters and column pruning into the scans and the
work scales with the cluster.
"""

__version__ = "0.1.0"
