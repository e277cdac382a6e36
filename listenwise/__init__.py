"""listenwise: behavioural listener cohorts and notification targeting on Spark.

Plays are counted per user and song, users get a taste vector from implicit-feedback
ALS and a cohort from K-means, each cohort gets its most popular artist, cohorts that
share an artist are merged, and every notification about an artist's new release is
routed to the merged cohort of that artist. Logged clicks are then replayed against
the computed audience to report click-through rates.

Every step is a DataFrame -> DataFrame function (``operators``), the readers and
writers live in ``sources``, column helpers in ``functions``, whole jobs over a folder
of tables in ``plans`` and the continuously running variants in ``streaming``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
