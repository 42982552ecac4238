"""Kinds of log message: the constant words of messages that differ only in values.

Words with a digit are values.  Names are values too, but look like any other
word; they show themselves by number: where messages agree but for one place, and
many different words stand there, that place holds names.  Everything after
the first count works on distinct wordings, not on messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.session import materialize

VALUE = "<*>"
SPACE = r"[ \t\r\n]+"
#: A word with a digit; possessive, so that long words are read once.
NUMBERED = r"[^ \t\r\n0-9]*+[0-9][^ \t\r\n]*+"


def wording(message: Column) -> Column:
    """The message with single spaces and each word that holds a digit blanked out."""
    return F.trim(F.regexp_replace(F.regexp_replace(message, NUMBERED, VALUE), SPACE, " "))


def log_templates(logs: DataFrame, names: int = 50) -> DataFrame:
    """Messages per template, with the first and last time of each.

    Places where at least `names` different words occur in otherwise equal
    messages are blanked out, up to half of a template's places; beyond that,
    those with the fewest words stay.
    """
    counted = logs.groupBy(wording(F.col("message")).alias("wording")).agg(F.count("*").alias("messages"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    counted = materialize(counted.withColumn("id", F.xxhash64("wording")))
    blanks = _name_places(counted.select("id", F.split("wording", " ").alias("words")), names)
    word = F.transform(F.split("wording", " "), lambda w, k: F.when(F.array_contains("places", k), F.lit(VALUE)).otherwise(w))
    template = F.when(F.col("places").isNull(), F.col("wording")).otherwise(F.array_join(word, " "))
    return counted.join(blanks, "id", "left").groupBy(template.alias("template")).agg(
        F.sum("messages").alias("messages"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def _name_places(wordings: DataFrame, names: int) -> DataFrame:
    """The places of each wording that hold names: (id, places), for wordings with any.

    Wordings that agree but for one place share a frame there.  A frame with
    enough words links its wordings; linked wordings get the same places.
    """
    words = wordings.select("id", "words", F.size("words").alias("n")).where("n > 1")
    hashes = F.transform("words", lambda w, k: F.xxhash64(k, w))
    whole = F.aggregate(hashes, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b))
    # Leaving a word out of the sum gives its frame.
    each = words.select("id", "n", whole.alias("whole"), F.posexplode(F.arrays_zip(F.col("words").alias("word"), hashes.alias("hash"))).alias("place", "w"))
    each = each.select("id", "n", "place", F.xxhash64("n", "place", F.col("whole").bitwiseXOR(F.col("w.hash"))).alias("frame"), (F.col("w.word") != VALUE).alias("name"))
    frames = each.groupBy("frame").agg(F.count_if("name").alias("words")).where(F.col("words") >= names)
    links = materialize(each.join(frames, "frame").select("id", "n", "place", "frame", "words"))
    while True:
        groups = _grouped(links)
        most = groups.groupBy("group", "n", "place").agg(F.max("words").alias("words")).groupBy("group", "n").agg(
            F.count("*").alias("places"), F.min(F.struct("words", (-F.col("place")).alias("back"))).alias("least")
        )
        over = materialize(most.where(F.col("places") > F.floor(F.col("n") / 2)).select("group", (-F.col("least.back")).alias("place")))
        if over.isEmpty():
            return groups.groupBy("group").agg(F.collect_set("place").alias("places")).join(groups.select("group", "id").distinct(), "group").select("id", "places")
        links = materialize(groups.join(over, ["group", "place"], "left_anti").select("id", "n", "place", "frame", "words"))


def _grouped(links: DataFrame) -> DataFrame:
    """Give all links that hang together through wordings or frames the smallest wording id among them, as `group`."""
    groups = links.withColumn("group", F.col("id"))
    before = None
    while True:
        for side in ("frame", "id"):
            least = groups.groupBy(side).agg(F.min("group").alias("group"))
            groups = links.join(least, side).select(*links.columns, "group")
        groups = materialize(groups)
        now = groups.agg(F.sum(F.col("group").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return groups
        before = now
