"""amity: follow-graph analytics on Spark.

Mutual friendships, adjacency tables, reach within k friendships, samples
and random picks, and the follow-event stream that keeps them current, all
as DataFrame operators built from Spark's own functions.
"""
