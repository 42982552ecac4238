"""Find secrets in texts: three known forms, and strings that look random.

Two character Markov models are learnt from labelled strings of the corpus:
values that have a known form of secret, and other long words.  A long string
of letters and digits is reported if the first model makes it much likelier
than the second.  Everything here is a column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms in the order in which they are listed: name, pattern, group that holds the value, its least length.
FORMS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
KINDS = (*(form[0] for form in FORMS), "random")
#: Strings that the models judge: long, with a letter and a digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}"
#: The models are fitted on about this many documents, chosen by hash.
SAMPLE_DOCUMENTS = 8_000
#: Weight of a uniform choice of character in each model, so that pairs never seen in the sample count for little.
UNIFORM = {True: 0.5, False: 0.25}
#: Characters seen about this often or less tell little about what follows them, so that one string cannot vouch for itself.
FEW = 50
#: Least log-likelihood ratio of a reported string.
LEAST_RATIO = 3.0

_LOW, _SIGNS = ord("+"), ord("z") - ord("+") + 1
_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _matches(text: Column, pattern: str, group: int, kind: int) -> Column:
    """All matches of `pattern` with their code point positions, from the lengths of the texts between them."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["gap"])
        end = begin + F.char_length(part["whole"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda s: s["spans"])).otherwise(F.array().cast(_SPANS))


def known_spans(text: Column) -> Column:
    """Spans of the known forms in order of start, then form; shorter values than a form asks for are left out."""

    def of(kind: int, pattern: str, group: int, least: int) -> Column:
        return F.filter(_matches(text, pattern, group, kind), lambda s: F.char_length(s["value"]) >= least)

    return F.array_sort(F.concat(*(of(k, *form[1:]) for k, form in enumerate(FORMS))))


def _steps(value: Column) -> Column:
    """Each pair of neighbouring characters as one number; characters outside the alphabet are left out."""
    signs = F.filter(F.transform(F.split(value, ""), lambda c: F.ascii(c) - _LOW), lambda c: (c >= 0) & (c < _SIGNS))
    count = F.greatest(F.size(signs) - 1, F.lit(0))
    return F.zip_with(F.slice(signs, 1, count), F.slice(signs, 2, count), lambda a, b: a * _SIGNS + b)


def learn_ratios(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Log-likelihood ratio (random over ordinary) of every character following every other.

    Only a bounded sample of documents is read closely, and only the counts of
    character pairs, at most 2 * 80 * 80 rows, reach the driver.  Without any
    labelled string all ratios are 0.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1))
    drawn = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) < F.lit(share * 1_000_000)
    sample = docs.where(drawn).select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("known", known_spans(F.col("text")))
    secrets = sample.select(F.explode(F.transform("known", lambda s: s["value"])).alias("value"), F.lit(True).alias("random"))
    others = sample.where(F.size("known") == 0).select(F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0))).alias("value"), F.lit(False).alias("random"))
    counted = secrets.union(others).select("random", F.explode(_steps(F.col("value"))).alias("step")).groupBy("random", "step").count().collect()
    counts = {(row["random"], row["step"]): row["count"] for row in counted}
    ratios = []
    for a in range(_SIGNS):
        chances = []
        for kind, uniform in UNIFORM.items():
            row = [counts.get((kind, a * _SIGNS + b), 0) for b in range(_SIGNS)]
            seen = sum(row)
            even = 1 - (1 - uniform) * seen / (seen + FEW)
            chances.append([even / _SIGNS + (1 - even) * n / max(seen, 1) for n in row])
        ratios += [math.log(x) - math.log(y) for x, y in zip(*chances, strict=True)]
    return ratios


def random_spans(text: Column, known: Column, ratios: list[float]) -> Column:
    """Spans of strings that the models find random and that no known span touches."""
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def is_random(span: Column) -> Column:
        ratio = F.aggregate(_steps(span["value"]), F.lit(0.0), lambda total, step: total + F.element_at(table, step + 1))
        apart = ~F.exists(known, lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
        return span["value"].rlike("[0-9]") & span["value"].rlike("[A-Za-z]") & apart & (ratio >= LEAST_RATIO)

    return F.filter(_matches(text, CANDIDATE, 0, len(FORMS)), is_random)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add `secret_spans` to every row: start, kind (index into KINDS), end (exclusive) and value.

    Positions count code points.  Null and empty texts have no spans.  The
    other columns are passed through; one named secret_spans is replaced.
    """
    ratios = learn_ratios(docs, id_col, text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = docs.withColumn("secret_spans", known_spans(text))
    return known.withColumn("secret_spans", F.array_sort(F.concat("secret_spans", random_spans(text, F.col("secret_spans"), ratios))))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by `mark`; spans that overlap share one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    whole = F.aggregate(spans, start, cut, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
