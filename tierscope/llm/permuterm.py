"""Group spelling variants: words that differ by one letter, found among the rotations of all words.

A word is closed by a mark and turned so that each letter in turn stands last:
``cat`` gives ``at$c``, ``t$ca`` and ``$cat``.  Words that differ in that letter
only share the rest of the rotation, and a word that lacks it has the rest as a
rotation of its own.  All rotations are dealt out by that rest, so one sorted
group holds all words that are one edit at one place away from each other.  It
can't hold more words than there are letters, and one without the letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.session import materialize

#: Letters of words: ASCII and the letters (and two signs) of the Latin-1 supplement.
LETTERS = r"A-Za-zÀ-ÿ"
#: Closes a word before it is turned; it is no letter.
MARK = "$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave all other letters as they are."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def letter_runs(docs: DataFrame, least_letters: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every maximal run of at least `least_letters` letters in the texts, A-Z lowered: (id_col, word), one row each.

    Null and empty texts have none; rows without an id count like others.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))
    return docs.select(F.col(id_col), F.explode(runs).alias("_run")).select(id_col, lower_ascii(F.col("_run")).alias("word"))


def spelling_forms(occurrences: DataFrame, least_letters: int = 7, least_count: int = 2, times: int = 10, word_col: str = "word") -> DataFrame:
    """Map every word to the more usual spelling next to it, and to the end of that chain.

    `occurrences` has one row for each time that a word was met; null words
    and words that are shorter than `least_letters` or met less than
    `least_count` times are left out.  Two words are near if one inserted,
    deleted or replaced letter turns one into the other.  Returns word, n,
    n_near (how many near words it has), form (the near word met most often, on
    a tie the smallest, if it was met at least `times` times as often as the
    word; else null), form_n and root (where forms lead in the end; the word
    itself without one).  `times` must be 2 or more, so that forms never lead
    back.  An empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("a form must be met at least twice as often as its variants")
    word = F.col(word_col)
    counted = occurrences.where(F.char_length(word) >= least_letters).groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    words = materialize(counted.where(F.col("n") >= least_count))
    near = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))).alias("best")
    told = words.select("word", "n", F.lit(0).alias("found"), F.lit(None).cast("string").alias("near"), F.lit(None).cast("bigint").alias("near_n")).union(_neighbours(words))
    best = told.groupBy("word").agg(F.max("n").alias("n"), F.sum("found").alias("n_near"), near)
    usual = -F.col("best.less") >= times * F.col("n")
    forms = materialize(best.select("word", "n", "n_near", F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.less")).alias("form_n")))
    roots = _roots(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word and place with near words: how many, and the most usual of them (word, n, found, near, near_n)."""
    length, at = F.char_length("word"), F.floor(F.col("turn") / 2).cast("int")
    turned = words.select("word", "n", F.explode(F.sequence(F.lit(0), 2 * length)).alias("turn")).select("word", "n", at.alias("at"), (F.col("turn") % 2 == 1).alias("gap"))
    # With a gap, the letter at `at` is the last of the rotation and is skipped.
    before = F.substring("word", F.lit(1), F.col("at"))
    rest = F.substring("word", F.col("at") + 1 + F.col("gap").cast("int"), F.char_length("word"))
    # A letter that repeats the one before it gives the same shorter word once more.
    again = F.col("gap") & (F.col("at") > 0) & (F.substring("word", F.col("at") + 1, F.lit(1)) == F.substring("word", F.col("at"), F.lit(1)))
    member = F.struct((-F.col("n")).alias("less"), "word", "gap", again.alias("again"))
    groups = turned.groupBy(F.concat(rest, F.lit(MARK), before).alias("rest")).agg(F.sort_array(F.collect_list(member)).alias("members")).where(F.size("members") > 1)

    def linked(one: Column, other: Column) -> Column:
        return (one["word"] != other["word"]) & ((one["gap"] & other["gap"]) | (one["gap"] != other["gap"]) & ~one["again"] & ~other["again"])

    each = groups.select("members", F.explode("members").alias("one"))
    others = each.select("one", F.filter("members", lambda other: linked(F.col("one"), other)).alias("others")).where(F.size("others") > 0)
    return others.select("one.word", (-F.col("one.less")).alias("n"), F.size("others").alias("found"), F.col("others")[0]["word"].alias("near"), (-F.col("others")[0]["less"]).alias("near_n"))


def _roots(links: DataFrame) -> DataFrame:
    """Follow (word, root) links to their ends; each round doubles how far every word has come."""
    links = materialize(links)
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = materialize(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        links = moved.select("word", "root")
