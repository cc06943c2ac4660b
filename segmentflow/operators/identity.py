"""Which users and contacts are the same customer: members that share an e-mail, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentflow.functions.text import email_is_valid
from segmentflow.operators.replica import content_digest
from segmentflow.sources.files import write_parquet


def member_emails(users: DataFrame, landing: DataFrame, contacts: DataFrame) -> DataFrame:
    """``member`` and ``email`` of every user and contact; a null e-mail stands for none that counts.

    Users also have the e-mails of landing rows with exactly their id.  Those are made distinct
    first, so that one user's many rows do not meet in the join.
    """
    cleaned = F.trim("email")
    email = F.when(email_is_valid(cleaned), F.lower(cleaned)).alias("email")
    ids = users.select(F.col("user_id").cast("string").alias("id")).distinct()
    landed = landing.select(F.trim("user_id").alias("id"), email).where("email is not null").distinct().join(ids, "id", "left_semi")
    user_emails = users.select(F.col("user_id").cast("string").alias("id"), email).unionByName(landed)
    named = lambda kind, c: F.concat(F.lit(f"{kind}:"), F.col(c)).alias("member")
    return user_emails.select(named("user", "id"), "email").unionByName(contacts.select(named("contact", "contact_id"), email)).distinct()


def smallest_reachable(links: DataFrame, out: str) -> DataFrame:
    """``member`` and the smallest member ``root`` that it reaches over ``links`` of the same columns.

    Each round first links every member's larger neighbours, then its smaller ones, to the
    smallest neighbour.  Distances shrink quickly, so long chains take few rounds.  Every
    round's links are written under ``out``; when a round changes none, all point to their root.
    """
    spark, digest, number = links.sparkSession, None, 0
    links = links.where("member != root")
    while True:
        both = links.unionByName(links.select(F.col("root").alias("member"), F.col("member").alias("root")))
        lowest = both.groupBy("member").agg(F.least(F.min("root"), "member").alias("low"))
        larger = both.where("root > member").join(lowest, "member").select(F.col("root").alias("member"), F.col("low").alias("root")).distinct()
        write_parquet(larger, f"{out}/round={number}/larger")
        larger = spark.read.parquet(f"{out}/round={number}/larger")
        lowest = larger.groupBy("member").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "member").where("root != low").select(F.col("root").alias("member"), F.col("low").alias("root"))
        write_parquet(smaller.unionByName(lowest.withColumnRenamed("low", "root")).distinct(), f"{out}/round={number}/links")
        links = spark.read.parquet(f"{out}/round={number}/links")
        before, digest = digest, content_digest(links)
        if digest == before:
            return links
        number += 1


def same_customers(emails: DataFrame, out: str) -> DataFrame:
    """``member``, ``customer_id`` (the smallest member of the same customer) and its number of ``members``.

    ``emails`` is a result of :func:`member_emails`.  Members of one e-mail are linked to the
    smallest of them, not with each other, so an e-mail of many members stays cheap.
    """
    emails = emails.sparkSession.read.parquet(write_parquet(emails, f"{out}/emails"))
    usable = emails.where("email is not null")
    links = usable.join(usable.groupBy("email").agg(F.min("member").alias("root")), "email").select("member", "root").distinct()
    roots = smallest_reachable(links, f"{out}/links")
    known = emails.select("member").distinct().join(roots, "member", "left")
    named = known.select("member", F.coalesce("root", "member").alias("customer_id"))
    return named.join(named.groupBy("customer_id").agg(F.count(F.lit(1)).alias("members")), "customer_id").select("member", "customer_id", "members")
