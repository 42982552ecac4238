"""Find benchmark passages in a corpus: an exact join of word windows over their rarest shingle.

Every run of ten words of a benchmark item is a window.  A text that contains a
window contains all of its three-word shingles, so it is enough to look for the
one that is rarest in the whole corpus.  Where a text has it, its place in the
window tells where the window must begin; the window has to fit there, and is
then compared word by word.  All of this runs in Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.components import broadcast_if_small
from tierscope.llm.permuterm import lower_ascii
from tierscope.session import materialize

#: Words of a window, and of a shingle in it.
WINDOW, SHINGLE = 10, 3
#: Windows that are broadcast together; more are searched for in several blocks.
BLOCK_WINDOWS = 500_000
#: What separates words once A-Z are lowered: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Key of the one extra row by which every text is reported; no shingle is taken for it.
_TEXT_KEY = -1


def split_words(text: Column) -> Column:
    """The words of a text, A-Z lowered; none for null."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _shingle(words: Column, at: Column, width: Column) -> Column:
    """Hash of the `width` words from `at` on."""
    return F.xxhash64(width, *[F.when(width > k, F.get(words, at + k)) for k in range(SHINGLE)])


def item_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", width: int = WINDOW) -> DataFrame:
    """Each distinct window of the items with the ids of those that hold it: (window, items).

    An item of fewer words than `width`, but not none, is one window.  The
    windows of items without an id are kept, but no id is listed for them.
    """
    words = items.select(F.col(id_col).alias("item"), split_words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    cut = words.select("item", "words", F.explode(starts).alias("at")).select("item", F.slice("words", F.col("at") + 1, F.lit(width)).alias("window"))
    return cut.groupBy("window").agg(F.collect_set("item").alias("items"))


def _places(texts: DataFrame, widths: list[int], *columns: str) -> DataFrame:
    """One row for each shingle of the texts (`key`, word `at`), and one more for each text (`at` is null)."""
    kinds, turn = len(widths), F.col("turn")
    # explode_outer: for explode, the optimizer would split every text a second time to skip empty ones.
    turns = texts.select("words", *columns, F.explode_outer(F.sequence(F.lit(0), F.size("words") * kinds)).alias("turn"))
    width = F.lit(widths[0]) if kinds == 1 else F.get(F.array(*map(F.lit, widths)), turn % kinds)
    at = turn if kinds == 1 else F.floor(turn / kinds).cast("int")
    last = turn == F.size("words") * kinds
    return turns.select("words", *columns, F.when(~last, at).alias("at"), F.when(last, F.lit(_TEXT_KEY)).otherwise(_shingle(F.col("words"), at, width)).alias("key"))


def find_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Where every text repeats a window of a benchmark item.

    Words are runs of digits, letters and characters beyond ASCII, A-Z lowered.
    Returns id_col, n_words, hits (array of start and length, in words, of each
    place where a window occurs), n_hit (words inside any of them) and items
    (ids of the items with such windows), one row for each row of `docs`.  Null
    and empty texts have no words; without items, nothing is hit.  Rows that
    repeat an id and its text are reported as often.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"), split_words(F.col(text_col)).alias("words"))
    windows = materialize(item_windows(items, item_id_col, item_text_col))
    width = F.least(F.size("window"), F.lit(SHINGLE))
    widths = sorted(row[0] for row in windows.select(width).distinct().collect()) or [SHINGLE]

    offsets = windows.select("window", "items", width.alias("width"), F.explode(F.sequence(F.lit(0), F.size("window") - width)).alias("offset"))
    offered = materialize(offsets.select("window", "items", "offset", _shingle(F.col("window"), F.col("offset"), F.col("width")).alias("key")))
    met = _places(texts, widths).where("at is not null").select("key").join(broadcast_if_small(materialize(offered.select("key").distinct())), "key").groupBy("key").count()
    # A window with a shingle that no text has is in no text.
    rarity = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "key")
    rarest = offered.join(met, "key", "left").groupBy("window").agg(F.min(rarity).alias("rarest"), F.first("items").alias("items")).where("rarest.count > 0")
    rarest = materialize(rarest.select("window", "items", F.col("rarest.key").alias("key"), F.col("rarest.offset").alias("offset")))

    blocks = rarest.count() // BLOCK_WINDOWS + 1
    found = reduce(DataFrame.union, [_verified(texts, rarest.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block), widths, block == 0) for block in range(blocks)])
    hit = F.when(F.col("start").isNotNull(), F.struct("start", "length"))
    told = found.groupBy("id", "digest", "n_words").agg(
        F.count_if(F.col("start").isNull()).cast("int").alias("copies"), F.sort_array(F.collect_set(hit)).alias("hits"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    return told.select(F.col("id").alias(id_col), F.col("n_words").cast("bigint").alias("n_words"), "hits", _covered(F.col("hits")).alias("n_hit"), "items", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).drop("_copy")


def _verified(texts: DataFrame, windows: DataFrame, widths: list[int], report_texts: bool) -> DataFrame:
    """Places where one of the broadcast windows really occurs; with `report_texts`, also a row for each text."""
    if report_texts:
        mark = windows.sparkSession.range(1).select(F.lit(None).cast("array<string>").alias("window"), F.lit(None).cast(windows.schema["items"].dataType).alias("items"), F.lit(_TEXT_KEY).cast("bigint").alias("key"), F.lit(0).alias("offset"))
        windows = windows.union(mark)
    places = _places(texts, widths, "id", "digest").withColumn("n_words", F.size("words"))
    start, length = F.col("at") - F.col("offset"), F.size("window")
    fits = (start >= 0) & (start + length <= F.col("n_words"))
    same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.greatest(length, F.lit(0))) == F.col("window")
    whole_text = F.col("at").isNull() & F.col("window").isNull()
    right = F.broadcast(windows.withColumnRenamed("key", "wanted"))
    joined = places.join(right, (F.col("key") == F.col("wanted")) & (whole_text | fits & same))
    return joined.select("id", "digest", "n_words", start.alias("start"), F.when(start.isNotNull(), length).alias("length"), "items")


def _covered(hits: Column) -> Column:
    """How many words lie in at least one of the sorted hits."""

    def add(told: Column, hit: Column) -> Column:
        end = hit["start"] + hit["length"]
        return F.struct(F.greatest(told["end"], end).alias("end"), (told["words"] + F.greatest(end - F.greatest(told["end"], hit["start"]), F.lit(0))).alias("words"))

    return F.aggregate(hits, F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("words")), add, lambda told: told["words"])
