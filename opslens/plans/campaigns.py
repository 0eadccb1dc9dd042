"""Alert mails that share malicious URLs, directly or through other mails, grouped into campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslens.plans.security import mail_verdicts_job
from opslens.sources.store import stored
from opslens.sources.tables import OpsTables


def campaign_of_mails(links: DataFrame) -> DataFrame:
    """``message_id, campaign_id`` for the mails of ``links`` (``message_id, url``), the campaign being its smallest mail.

    Every mail starts as a campaign of its own. In each round a URL takes the smallest campaign of its mails, a mail the
    smallest of its URLs, and then the campaign that its campaign's first mail now belongs to, so that long chains of
    mails shrink by leaps. Campaign ids only ever fall: when their sum stays, all are settled.
    """
    labels = links.select("message_id", F.col("message_id").alias("campaign_id")).distinct()
    before = None
    while True:
        total = labels.agg(F.sum(F.col("campaign_id").cast("decimal(38,0)"))).first()[0]
        if total == before:
            return labels
        before = total
        of_url = links.join(labels, "message_id").groupBy("url").agg(F.min("campaign_id").alias("campaign_id"))
        of_mail = stored(links.join(of_url, "url").groupBy("message_id").agg(F.min("campaign_id").alias("campaign_id")), "campaign-steps")
        leap = of_mail.select(F.col("message_id").alias("campaign_id"), F.col("campaign_id").alias("first"))
        labels = stored(of_mail.join(leap, "campaign_id").select("message_id", F.col("first").alias("campaign_id")), "campaigns")


def alert_campaigns(verdicts: DataFrame, mails: DataFrame) -> DataFrame:
    """One row per mail with a malicious URL: ``message_id, campaign_id, mails, urls, first_received, last_received``.

    ``verdicts`` are the URLs of each mail with their verdict. Counts and times are those of the whole campaign.
    """
    malicious = verdicts.where("verdict = 'Malicious' and message_id is not null").select("message_id", "url").distinct()
    links = stored(malicious, "malicious-links")
    members = campaign_of_mails(links)
    received = mails.groupBy("message_id").agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    sizes = members.join(received, "message_id", "left").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("mails"), F.min("first").cast("timestamp").alias("first_received"),
        F.max("last").cast("timestamp").alias("last_received"))
    # All mails of a URL are in one campaign, so a URL counts where its smallest mail is.
    urls = links.groupBy("url").agg(F.min("message_id").alias("message_id")).join(members, "message_id").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("urls"))
    return members.join(sizes.join(urls, "campaign_id"), "campaign_id").select(
        "message_id", "campaign_id", "mails", "urls", "first_received", "last_received")


def alert_campaigns_job(spark, root):
    """The campaign of every alert mail that lists a malicious URL."""
    return alert_campaigns(mail_verdicts_job(spark, root), OpsTables(spark, root).alert_mails)
