"""Personal data in texts: fixed patterns, and further spans that boosted trees accept.

Patterns with a check of their own (digits of a card number, parts of an
address) find the certain spans.  Generators with a high recall then propose
candidates in looser spellings.  Gradient-boosted trees learn from the certain
spans how personal data look and where they stand, without the marks that the
patterns go by, and score the other candidates.  A candidate is added where its
score reaches a threshold that held-out candidates prove precise enough.

All of it runs as DataFrame functions inside the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

KINDS = ("email", "ip", "card", "phone")

# A match begins where the last one ended or at the first character of its kind, so that long runs are read once.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9][0-9 -]{11}", "phone": "\\+[0-9]"}

#: Looser spellings: marked or spelled-out at signs, and groups of seven digits or more.
_LOOSE_EMAIL = r"(?<!\S)\S*?(?:@|[\[({]at[\])}])\S*+|(?<!\S)\S++ [\[({]at[\])}] \S++"
_LOOSE_NUMBER = r"(?<![0-9])[(+]?[0-9](?:[\x20()./\[\]-]{0,3}[0-9]){6,}+"

_WORDS = r"(?i)(mail|tel|phone|fon|fax|call|mobil|cell|contact|card|visa|karte|carte|tarjeta|host|server|address|adresse)\W*$"
#: At signs without a name before or a host with a dot after them: handles, annotations in code, prices, places.
_NO_ADDRESS = r"^[^A-Za-z0-9@]*@|(?:@|[\[({]at[\])}])(?!.*\bdot\b)[^.]*$"
#: Bare digits, dates with what follows them, and versions, which have a group of one digit after a dot.
_NO_PHONE = (r"^[0-9]+$|^(19|20)[0-9]{2}([./-])[0-9]{1,2}\2[0-9]{1,2}(?![0-9])|^[0-9]{1,2}([./-])[0-9]{1,2}\3(19|20)[0-9]{2}(?![0-9])"
             r"|^[0-9]+(\.[0-9]+)*\.[0-9](\.[0-9]+)*$")
_OTHER_NUMBER = r"(?i)\b(article|artikel|item|part|order|invoice|serial|version|sku|isbn|issn|ean)\W*((no|nr|number)\W*)?$"
_SPAN = "array<struct<kind:int,start:int,end:int,value:string>>"


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """All matches with their ranges in code points, from left to right."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.zip_with(found, between, lambda m, gap: F.struct(m.alias("m"), F.length(gap).alias("gap")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["m"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["m"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(F.filter(pairs, lambda p: p["m"].isNotNull()), nothing, add, lambda done: done["spans"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    n = F.length(digits)

    def worth(i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        twice = F.when((n - i) % 2 == 1, 2 * digit).otherwise(digit)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


#: What a match of the pattern must pass.
_CHECKS = {
    "email": lambda span: F.lit(True),
    "ip": lambda span: F.forall(F.split(span["value"], r"\."), lambda part: F.coalesce(
        F.regexp_replace(part, "^0+(?=.)", "").try_cast("int") <= 255, F.lit(False))),
    "card": lambda span: F.length(_digits(span["value"])).between(13, 19) & _luhn(_digits(span["value"])),
    "phone": lambda span: F.length(_digits(span["value"])).between(9, 15),
}


def certain_spans(text: Column) -> Column:
    """Spans (``kind`` as a number in ``KINDS``, ``start``, ``end``, ``value``) by kind, then place."""
    none = F.array().cast(_SPAN)
    found = []
    for number, kind in enumerate(KINDS):
        spans = F.filter(_spans(text, _PATTERNS[kind], number), _CHECKS[kind])
        found.append(F.when(text.rlike(_NEEDS[kind]), spans).otherwise(none))
    return F.concat(*found)


def candidates(text: Column) -> Column:
    """Spans of all looser spellings; they may overlap each other and certain spans."""
    none = F.array().cast(_SPAN)
    return F.concat(F.when(text.rlike(r"@|[\[({]at[\])}]"), _spans(text, _LOOSE_EMAIL, 0)).otherwise(none),
                    F.when(text.rlike("[0-9][^A-Za-z]{5}"), _spans(text, _LOOSE_NUMBER, -1)).otherwise(none))


def _kind(span: Column) -> Column:
    """Number candidates are what their form is closest to."""
    value = span["value"]
    return (F.when(span["kind"] >= 0, span["kind"]).when(value.rlike(r"^[0-9]{1,3}(\W{1,3}[0-9]{1,3}){3}$"), 1)
            .when(F.length(_digits(value)) >= 13, 2).otherwise(3))


def _label() -> Column:
    """1 for certain spans, 0 for what fails a check or has the form of something else, null for what only the trees can tell."""
    digits = _digits(F.col("value"))
    refuted = (F.when(F.col("kind") == 0, F.col("value").rlike(_NO_ADDRESS))
               .when(F.col("kind") == 1, F.exists(F.split("value", r"[^0-9]+"), lambda part: part.try_cast("int") > 255))
               .when(F.col("kind") == 2, (F.length(digits) > 19) | ~_luhn(digits))
               .when(F.col("kind") == 3, F.col("value").rlike(_NO_PHONE) | F.col("before").rlike(_OTHER_NUMBER)))
    return F.when(F.exists("certain", lambda s: _meets(s) & (s["kind"] == F.col("kind"))), 1.0).when(refuted, 0.0)


def _meets(span: Column) -> Column:
    return (span["start"] < F.col("end")) & (span["end"] > F.col("start"))


def _features() -> Column:
    """What the trees see: the form of the value and what stands around it, but no country code and no check digit."""
    value = F.regexp_replace("value", r"^\+[0-9]{1,3}[\x20.-]?", "")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    flag = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    return F.array(
        F.col("kind").cast("double"), count("[0-9]"), count("[0-9]+"), count("[A-Za-z]"), count(r"[\x20]"), count(r"\."), count("-"),
        count(r"[()]"), count(r"[/\[\]{}]"), count(r"\.[A-Za-z]{2,}"), F.least(F.length(value), F.lit(200)).cast("double"),
        flag(F.col("before").rlike(r"[A-Za-z]\W*$")), flag(F.col("before").rlike(r"[\"'=#/_-]$")), flag(F.col("before").rlike(_WORDS)),
        flag(F.col("after").rlike(r"^[A-Za-z0-9%\"'=/_-]")))


def _thresholds(judged: DataFrame, precision: float, doubt_rows: int) -> DataFrame:
    """(kind, threshold): the lowest score from which on the held-out candidates of a kind are precise enough.

    The refuted ones must fall below it in the same share, however few they are
    beside the certain ones.  A kind without refuted ones has no threshold.
    """
    steps = judged.select("kind", "label", F.floor(F.col("score") * 50).alias("step"))
    above = (steps.select("kind", "label", F.explode(F.sequence(F.lit(0).cast("long"), "step")).alias("step"))
             .groupBy("kind", "step").agg(F.count("*").alias("n"), F.sum("label").alias("right")))
    wrong = F.col("n") - F.col("right")
    above = above.withColumn("refuted", F.max(wrong).over(Window.partitionBy("kind")))
    return (above.where((F.col("n") >= doubt_rows) & (F.col("right") >= precision * F.col("n"))
                        & (F.col("refuted") > 0) & (wrong <= (1 - precision) * F.col("refuted")))
            .groupBy("kind").agg((F.min("step") / 50).alias("threshold")))


def find_personal_data(docs: DataFrame, precision: float = 0.95, most_training_rows: int = 50_000, least_held_out: int = 50) -> DataFrame:
    """(doc_id, certain, spans): personal data in each text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``certain`` lists what the fixed patterns find and ``spans`` that and the
    accepted candidates, each with ``kind`` (a number in ``KINDS``), ``start``
    and ``end`` (code points, the end exclusive), by kind and start.  An added span
    overlaps no other, and nothing is added that has the form of something else.  The trees are fitted on about
    ``most_training_rows`` candidates at most, chosen by a hash, half of all
    being held out for the thresholds; where these are all certain, or all
    refuted, or fewer than ``least_held_out`` of a kind reach its threshold, nothing of it is added.  Null texts have no spans.  Every row is returned.
    """
    text = F.coalesce("text", F.lit(""))
    found = stored(docs.select(
        "doc_id", F.xxhash64("text").alias("digest"), certain_spans(text).alias("certain"),
        F.transform(candidates(text), lambda s: F.struct(
            _kind(s).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"],
            F.substr(text, F.greatest(s["start"] - 19, F.lit(1)), F.least(s["start"], F.lit(20))).alias("before"),
            F.substr(text, s["end"] + 1, F.lit(5)).alias("after"))).alias("candidates")), "spans")
    rows = found.where("size(candidates) > 0").select("doc_id", "digest", "certain", F.inline("candidates")).distinct()
    rows = stored(rows.select(
        "doc_id", "digest", "kind", "start", "end", _label().alias("label"), F.exists("certain", _meets).alias("taken"),
        array_to_vector(_features()).alias("features"),
        F.pmod(F.xxhash64("value", "before"), F.lit(1 << 20)).alias("draw")), "candidates")
    learned = rows.where("draw % 2 = 0 and label is not null")
    counts = learned.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    certain = F.transform("certain", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = found.select("doc_id", "digest", certain.alias("certain"))
    if not 0 < counts[1] < counts[0]:
        return found.select("doc_id", "certain", F.col("certain").alias("spans"))
    sample = learned.where(F.col("draw") < min(1.0, most_training_rows / counts[0]) * (1 << 20))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(sample)
    scored = trees.transform(rows).withColumn("score", vector_to_array("probability")[1])
    thresholds = _thresholds(scored.where("draw % 2 = 1 and label is not null"), precision, least_held_out)
    added = (scored.where("not taken and label is null").join(F.broadcast(thresholds), "kind").where("score >= threshold")
             .groupBy("doc_id", "digest")
             .agg(F.array_sort(F.collect_set(F.struct("start", "end", "kind"))).alias("added")))
    # Of added spans that overlap, the first stays.
    apart = F.aggregate("added", F.array().cast("array<struct<start:int,end:int,kind:int>>"), lambda kept, s: F.when(
        s["start"] >= F.coalesce(F.try_element_at(kept, F.lit(-1))["end"], F.lit(0)), F.concat(kept, F.array(s))).otherwise(kept))
    added = added.select(F.col("doc_id").alias("of"), F.col("digest").alias("of_digest"), F.transform(
        apart, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("added"))
    return (found.join(added, F.col("doc_id").eqNullSafe(F.col("of")) & F.col("digest").eqNullSafe(F.col("of_digest")), "left")
            .select("doc_id", "certain", F.array_sort(F.concat(
                "certain", F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>")))).alias("spans")))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans, the first is replaced."""
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])

    def add(done: Column, s: Column) -> Column:
        parts = F.concat(done["parts"], F.array(F.substr(text, done["at"] + 1, s["start"] - done["at"]), names[s["kind"]]))
        return F.when(s["start"] < done["at"], done).otherwise(F.struct(s["end"].alias("at"), parts.alias("parts")))

    return F.aggregate(order, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1, F.length(text))))
