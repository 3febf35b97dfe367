"""vigil: payment watch-list screening analytics on Spark.

Screening responses arrive as JSON beside the payments they screen. This
package pairs and validates those messages, classifies every hit and payment,
flattens them into day-partitioned fact tables, and builds the compliance
reports, exports, retention jobs and pipeline-health metrics on top, all as
DataFrame functions that Catalyst plans.
"""

__all__ = ["session"]
