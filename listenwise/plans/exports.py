"""The whole batch job: four raw inputs to five CSV exports, and the ingest jobs.

Exports keep the column headers downstream readers of the campaign files expect:

=============================  =================================================
folder                         header
=============================  =================================================
NotificationNumber1            UserID,ClusterID,ArtistID,NotificationID
UserClusterArtist              UserID,NewCommonClusterID,PopularArtistID
NotificationNumber2            UserID,NewCommonClusterID,PopularArtistID,NotificationID
CTRData                        NotificationID,CTR (one file)
CTRSpecificNotificationData    NotificationID,CTR (one file)
=============================  =================================================
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listenwise.functions.ids import HASH_COHORT_BUCKETS
from listenwise.operators import models
from listenwise.plans.campaign import SELECTED_NOTIFICATIONS, Campaign
from listenwise.plans.sql_common import ALL_CTES
from listenwise.session import materialize, work_path
from listenwise.sources import ingest as ingest_mod
from listenwise.sources.csv import read_report, write_report
from listenwise.sources.tables import Tables, clicks, credits, notification_targets, plays
from listenwise.sources.versions import VersionedFolder

LISTENER_AUDIENCE_EXPORT = "NotificationNumber1"
USER_PROFILES_EXPORT = "UserClusterArtist"
COHORT_AUDIENCE_EXPORT = "NotificationNumber2"
CTR_EXPORT = "CTRData"
SELECTED_CTR_EXPORT = "CTRSpecificNotificationData"

CTR_REPORT_SCHEMA = T.StructType(
    [T.StructField("NotificationID", T.StringType()), T.StructField("CTR", T.DoubleType())]
)


def _headed(df: DataFrame, names: dict[str, str]) -> DataFrame:
    return df.select(*[F.col(c).alias(h) for c, h in names.items()])


@dataclass
class CampaignRun:
    campaign: Campaign
    output_root: str
    silhouette: float | None = None

    def export(self, name: str) -> str:
        return f"{self.output_root.rstrip('/')}/{name}"


def write_exports(campaign: Campaign, output_root: str) -> CampaignRun:
    """Write the five exports of ``campaign`` under ``output_root``, overwriting each folder."""
    run = CampaignRun(campaign, output_root)
    write_report(_headed(campaign.listener_audience, {
        "user_id": "UserID", "cohort_id": "ClusterID", "artist_id": "ArtistID", "notification_id": "NotificationID",
    }), run.export(LISTENER_AUDIENCE_EXPORT))
    write_report(_headed(campaign.profiles, {
        "user_id": "UserID", "merged_cohort_id": "NewCommonClusterID", "popular_artist_id": "PopularArtistID",
    }), run.export(USER_PROFILES_EXPORT))
    write_report(_headed(campaign.cohort_audience, {
        "user_id": "UserID", "merged_cohort_id": "NewCommonClusterID", "popular_artist_id": "PopularArtistID",
        "notification_id": "NotificationID",
    }), run.export(COHORT_AUDIENCE_EXPORT))
    ctr_names = {"notification_id": "NotificationID", "ctr": "CTR"}
    write_report(_headed(campaign.ctr, ctr_names), run.export(CTR_EXPORT), single_file=True)
    write_report(_headed(campaign.selected_ctr, ctr_names), run.export(SELECTED_CTR_EXPORT), single_file=True)
    return run


def run_campaign(listens: DataFrame, song_artists: DataFrame, notification_clicks: DataFrame,
                 notification_artists: DataFrame, output_root: str,
                 ids: Sequence[str] = SELECTED_NOTIFICATIONS, cohorts: DataFrame | None = None,
                 max_cohorts: int | None = None, counts: DataFrame | None = None) -> CampaignRun:
    """Run the whole job from the four raw inputs to the five exports.

    Rows lacking a used id are dropped from all four inputs. With ``cohorts`` = None users
    take their hash cohort; otherwise ``cohorts`` is a ``(user_id, cohort_id)`` table
    of at most ``max_cohorts`` cohorts. The shared intermediate tables are written once, so all exports agree.
    ``counts`` are the play counts of ``listens``, where they are stored already.
    """
    if cohorts is None:
        bound = HASH_COHORT_BUCKETS
    else:
        bound = max_cohorts if max_cohorts is not None else models.CohortModel().k
    campaign = Campaign(plays(listens), credits(song_artists), clicks(notification_clicks),
                        notification_targets(notification_artists), ids, cohorts, bound, materialize_steps=True)
    if counts is not None:
        campaign.counts = counts
    return write_exports(campaign, output_root)


def publish_exports(campaign: Campaign, folder: str) -> CampaignRun:
    """Write the five exports as a new version of ``folder`` and show them to readers all at once.

    Until the last export is written, readers keep seeing the earlier run whole. A run that stopped half-way
    is simply started again; what it left behind is never read.
    """
    published = VersionedFolder(campaign.plays.sparkSession, folder)
    earlier, version = published.latest(), published.new()
    run = write_exports(campaign, version)
    published.publish(version, earlier)
    return run


def published_export(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """One of the five exports of the run that ``folder`` shows now, under ``schema`` (its columns in order).

    To read several exports of the same run while others publish, take ``VersionedFolder(spark, folder).latest()``
    once and read them below it.
    """
    version = VersionedFolder(spark, folder).latest()
    if version is None:
        raise FileNotFoundError(f"{folder} holds no published campaign")
    return read_report(spark, f"{version}/{name}", schema)


def read_ctr_export(spark: SparkSession, path: str) -> DataFrame:
    """What a reader of a CTR export sees: ``NotificationID`` as text, ``CTR`` as a double."""
    return read_report(spark, path, CTR_REPORT_SCHEMA)


def campaign_report_given_cohorts_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole job with hash cohorts; writes the five exports, returns the click-through report."""
    t = Tables(spark, root)
    run = run_campaign(t.listens, t.song_artists, t.notification_clicks, t.notification_artists,
                       work_path(spark, "campaign-exports"))
    return run.campaign.ctr


def campaign_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Whole job with learned cohorts (ALS taste vectors, K-means k=20000, seed 46).

    Writes the five exports and returns the click-through report with the silhouette of
    the learned cohorts on every row.
    """
    from listenwise.operators.features import play_counts

    t = Tables(spark, root)
    counts = materialize(play_counts(t.plays), "play-counts")
    user_cohorts, labelled = models.learn_user_cohorts(counts, stored=True)
    silhouette = models.cohort_silhouette(labelled, "factors", "cohort_id")
    run = run_campaign(t.listens, t.song_artists, t.notification_clicks, t.notification_artists,
                       work_path(spark, "campaign-exports"), cohorts=user_cohorts, counts=counts)
    return run.campaign.ctr.withColumn("silhouette", silhouette.select("silhouette").scalar())


# The click-through report as exported: one row per notification with a clicking recipient.
CAMPAIGN_REPORT_GIVEN_COHORTS_SQL = ALL_CTES + "\nSELECT notification_id, ctr FROM ctr"


def export_ctr_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the hash-cohort click-through report as one headed CSV file and read it back."""
    from listenwise.plans.campaign import HashCohortCampaign

    out = work_path(spark, "ctr-report")
    write_report(_headed(HashCohortCampaign(spark, root).ctr, {"notification_id": "NotificationID", "ctr": "CTR"}),
                 out, single_file=True)
    return read_ctr_export(spark, out)


# What a reader of the exported click-through file sees.
EXPORT_CTR_REPORT_SQL = ALL_CTES + '\nSELECT notification_id AS "NotificationID", ctr AS "CTR" FROM ctr'


def _ingest_job(spark: SparkSession, root: str, name: str, keep: list[str]) -> DataFrame:
    done = ingest_mod.ingest_table(spark, root, name, keep, work_path(spark, f"ingest-{name}"))
    return done.clean(spark)


def ingest_listens_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean play table ``(user_id, song_id)``; incomplete reports go to quarantine."""
    return _ingest_job(spark, root, "listens", ["user_id", "song_id"])


def ingest_song_artists_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean credit table; incomplete credits go to quarantine."""
    return _ingest_job(spark, root, "song_artists", ["song_id", "artist_id"])


def ingest_notification_clicks_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean click table; incomplete clicks go to quarantine."""
    return _ingest_job(spark, root, "notification_clicks", ["notification_id", "user_id"])


def ingest_notification_artists_job(spark: SparkSession, root: str) -> DataFrame:
    """Clean notification-artist table; incomplete rows go to quarantine."""
    return _ingest_job(spark, root, "notification_artists", ["notification_id", "artist_id"])


INGEST_LISTENS_SQL = """
SELECT user_id, song_id FROM listens
WHERE user_id IS NOT NULL AND user_id <> '' AND song_id IS NOT NULL AND song_id <> ''"""

INGEST_SONG_ARTISTS_SQL = """
SELECT song_id, artist_id FROM song_artists
WHERE song_id IS NOT NULL AND song_id <> '' AND artist_id IS NOT NULL AND artist_id <> ''"""

INGEST_NOTIFICATION_CLICKS_SQL = """
SELECT notification_id, user_id FROM notification_clicks
WHERE notification_id IS NOT NULL AND notification_id <> '' AND user_id IS NOT NULL AND user_id <> ''"""

INGEST_NOTIFICATION_ARTISTS_SQL = """
SELECT notification_id, artist_id FROM notification_artists
WHERE notification_id IS NOT NULL AND notification_id <> '' AND artist_id IS NOT NULL AND artist_id <> ''"""
