"""Bond-strength analytics for tissue converting, built on Spark DataFrames.

Readings from the converting line and its paper machines are placed on a
15-minute grid, carried forward, traced lot by lot from making to use and
turned into one feature row per bond test; the feature table then feeds
class rebalancing, boosted-tree quality models, significance tests,
attributions and profile reports.

Subpackages:

* ``sources``   -- declared-schema readers, catalogue dimension, versioned table store
* ``functions`` -- column expressions: number parsing, time grid arithmetic
* ``operators`` -- keyed DataFrame operators (bucketing, filling, genealogy, ...)
* ``plans``     -- jobs that read the plant tables and compose the operators
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

from bondline.settings import StudyWindow, DEFAULT_WINDOW

__all__ = ["StudyWindow", "DEFAULT_WINDOW"]
