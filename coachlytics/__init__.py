"""Coachlytics: team coaching and assessment analytics on Apache Spark.

Teams hold pods and members; admins post daily challenges; members answer
them; answers get a score and a critique. This package turns the raw tables
of such a service into reports (leaderboards, response rates, non-responder
lists, audits), applies batches of change requests as new table snapshots,
and runs rubric parsing and model-assisted grading as distributed jobs.

Every operator is a plain function from DataFrames to a DataFrame. Nothing
is collected to the driver and nothing reads the wall clock: times such as
``as_of`` are parameters.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
