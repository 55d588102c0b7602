"""reelrank: vote-weighted film rankings and credit leaderboards on Spark.

The package is a set of DataFrame-in, DataFrame-out functions built from
Spark's own expressions, so Catalyst plans every step.  The one Python step
is an Arrow-batched running sum inside the distributed row numbering.  See
``README.md`` for the module map.
"""

from reelrank.schemas import Reports, Tables

__all__ = ["Reports", "Tables"]
