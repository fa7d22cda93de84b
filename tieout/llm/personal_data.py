"""Personal data in texts: rules that always hold, and a model for what the rules miss.

Generous patterns propose spans, which may overlap. Addresses, card and phone numbers that pass their checks
are found for certain. They also teach boosted trees what such spans look like, by format and by
the words around them. Another proposal counts as right if there is evidence: a spelled-out address or a phone number without its plus
also occurs in its certain form, a card number passes its check. Proposals are added where the trees' probability reaches their kind's
threshold, calibrated on proposals that the trees didn't learn from. A kind with too few of those adds none.

Everything runs as DataFrame expressions; no text leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: What counts as each kind, leftmost first. Possessive loops and the look-behinds keep the time linear in the
#: text's length; ``\\G`` lets a match begin where the last one ended.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Looser patterns, which only propose.
PROPOSALS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++(?: ?[\[(]at[\])] ?| at )[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[A-Za-z0-9-]++)++",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[ ./_-]{0,3}+[0-9]){11,}+(?![A-Za-z])",
    "phone": r"(?<![0-9A-Za-z+])[(0-9](?:[ ()./-]{0,3}+[0-9]){6,}+(?![A-Za-z])",
}
SAMPLE_SPANS = 20_000
MIN_PRECISION = 0.9
MIN_CHECKED = 30
#: A leaf of a tree holds at least so many spans, so that no single match is learned by heart.
LEAF_SPANS = 20
CUE = "(?i)(mail|kontakt|contact|write|tel|phone|call|fax|mobile|card|visa|konto|account|pay|ip|host|server)"


def _valid(kind: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    small = r"0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", match.rlike(rf"^{small}(\.{small}){{3}}$"))
        .when(kind == "card", F.length(digits).between(13, 19) & F.call_function("luhn_check", digits))
        .otherwise(F.length(digits).between(9, 15))
    )


def _certain_form(kind: Column, match: Column) -> Column:
    """What a match has in common with its certain form: the plain address, or a phone number's last eight digits."""
    at = F.regexp_replace(F.lower(match), r" ?[\[(]at[\])] ?| at ", "@")
    return F.when(kind == "email", F.regexp_replace(at, r" ?[\[(]dot[\])] ?| dot ", ".")).when(
        kind == "phone", F.right(F.regexp_replace(match, "[^0-9]", ""), F.lit(8))
    )


def with_evidence(found: DataFrame) -> DataFrame:
    """``found`` with ``right``: whether a span is certain or something shows that it is of its kind."""
    form = _certain_form(F.col("kind"), F.col("match"))
    certain = found.where("sure").select("kind", form.alias("form")).where("form IS NOT NULL").distinct().withColumn("known", F.lit(True))
    known = F.col("sure") | (F.col("valid") & (F.coalesce("known", F.lit(False)) | F.col("kind").isin("card", "ip")))
    return found.withColumn("form", form).join(certain, ["kind", "form"], "left").withColumn("right", known).drop("form", "known")


def _found(pattern: str, kind: str, sure: bool) -> Column:
    """What lies before, in and after each match of one pattern."""
    gaps = F.split("text", pattern, -1)
    around = F.transform(
        gaps, lambda g: F.struct(F.length(g).alias("gap"), F.right(g, F.lit(20)).alias("ahead"), F.left(g, F.lit(2)).alias("behind"))
    )
    matches = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    return F.struct(F.lit(kind).alias("kind"), F.lit(sure).alias("sure"), around.alias("around"), matches.alias("matches"))


def spans(docs: DataFrame) -> DataFrame:
    """Every proposed span: doc_id, text_hash, kind, sure, start, end (code points, end exclusive), match, ahead, behind.

    ``sure`` spans are those of ``RULES`` that pass their checks.
    """
    found = [_found(p, k, True) for k, p in RULES.items()] + [_found(p, k, False) for k, p in PROPOSALS.items()]
    per_rule = (
        docs.where(F.col("text").rlike("[0-9@]| at |[(\\[]at"))
        .select("doc_id", "text_hash", F.explode(F.array(*found)).alias("found"))
        .select("doc_id", "text_hash", "found.*")
        .where(F.size("matches") > 0)
    )
    one = per_rule.select("doc_id", "text_hash", "kind", "sure", "around", F.posexplode("matches").alias("place", "match"))
    one = one.select(
        "*",
        F.col("around")[F.col("place")]["gap"].alias("gap"),
        F.col("around")[F.col("place")]["ahead"].alias("ahead"),
        F.col("around")[F.col("place") + 1]["behind"].alias("behind"),
    ).drop("around")
    before = Window.partitionBy("doc_id", "text_hash", "kind", "sure").orderBy("place")
    end = F.sum(F.col("gap") + F.length("match")).over(before)
    return (
        one.dropDuplicates(["doc_id", "text_hash", "kind", "sure", "place"])
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.length("match"))
        .withColumn("valid", _valid(F.col("kind"), F.col("match")))
        .withColumn("sure", F.col("sure") & F.col("valid"))
        .drop("gap", "place")
    )


FEATURES = ("chars", "digits", "letters", "signs", "groups", "plus", "bracket", "cue", "word_before", "word_after", "email_like")


def _described(found: DataFrame) -> DataFrame:
    """Format and context of each span, as numbers."""

    def count(pattern: str) -> Column:
        return F.length("match") - F.length(F.regexp_replace("match", pattern, ""))

    return found.select(
        "*",
        F.length("match").alias("chars"),
        count("[0-9]").alias("digits"),
        count("[A-Za-z]").alias("letters"),
        count("[ ()./_-]").alias("signs"),
        F.size(F.split("match", "[^0-9A-Za-z]+")).alias("groups"),
        F.col("match").startswith("+").cast("int").alias("plus"),
        F.col("match").rlike(r"[\[(]").cast("int").alias("bracket"),
        F.col("ahead").rlike(CUE).cast("int").alias("cue"),
        F.col("ahead").rlike(r"\p{L}\s?$").cast("int").alias("word_before"),
        F.col("behind").rlike(r"^\s?\p{L}").cast("int").alias("word_after"),
        (F.col("kind") == "email").cast("int").alias("email_like"),
    )


def different_matches(labelled: DataFrame, limit: int) -> DataFrame:
    """Features and label of up to ``limit`` different matches, each once however often it is repeated."""
    one = F.min_by(F.struct("features", "label"), "context").alias("one")
    return labelled.groupBy("hash", "kind").agg(one).orderBy("hash", "kind").limit(limit).select("one.*")


def thresholds(tried: list) -> dict[str, float]:
    """Per kind, the probability from which on enough held-out proposals are right.

    ``tried`` has the proposals of each kind and fiftieth of the probability: kind, step, right, all. A threshold lies halfway between
    the last step that is good enough and the next one in which any proposals fell.
    """
    found: dict[str, float] = {}
    for kind in {row["kind"] for row in tried}:
        steps = sorted((row for row in tried if row["kind"] == kind), key=lambda r: -r["step"])
        right, total = 0.0, 0
        for row, lower in zip(steps, [*(r["step"] for r in steps[1:]), -1], strict=True):
            right, total = right + row["right"], total + row["all"]
            if total >= MIN_CHECKED and right >= MIN_PRECISION * total:
                found[kind] = (row["step"] + lower + 1) / 100
    return found


def _added(found: DataFrame, sample_spans: int) -> DataFrame:
    """Uncertain spans that the trees accept and that touch no certain span, the earliest of any that overlap."""
    described = VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep").transform(_described(with_evidence(found)))
    label, context = F.col("right").cast("double").alias("label"), F.xxhash64("ahead", "behind").alias("context")
    labelled = described.select("kind", "features", "sure", label, context, F.xxhash64("match").alias("hash"))
    learned = stored(different_matches(labelled.where("pmod(hash, 4) <> 0"), sample_spans).coalesce(1), "labelled-spans")
    if learned.select("label").distinct().count() < 2:
        return found.where("false")
    model = GBTClassifier(maxIter=8, maxDepth=4, minInstancesPerNode=LEAF_SPANS, seed=1).fit(learned)
    likely = vector_to_array("probability")[1]
    tried = model.transform(labelled.where("NOT sure AND pmod(hash, 4) = 0")).groupBy("kind", F.floor(likely * 50).alias("step"))
    threshold = F.lit(2.0)
    for kind, least in thresholds(tried.agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect()).items():
        threshold = F.when(F.col("kind") == kind, least).otherwise(threshold)
    accepted = model.transform(described.where("NOT sure AND valid")).where(likely >= threshold).select(found.columns)
    every = found.where("sure").union(accepted)
    by_start = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    before = F.coalesce(F.max("end").over(by_start.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    next_sure = F.min(F.when(F.col("sure"), F.col("start"))).over(by_start.rangeBetween(0, Window.unboundedFollowing))
    best = F.row_number().over(by_start.partitionBy("doc_id", "text_hash", "start").orderBy(F.desc("end"), "kind"))
    free = (before <= F.col("start")) & (F.coalesce(next_sure, F.col("end")) >= F.col("end")) & (best == 1)
    return every.withColumn("free", free).where("free AND NOT sure").drop("free")


def find_personal_data(docs: DataFrame, sample_spans: int = SAMPLE_SPANS) -> DataFrame:
    """``docs`` (doc_id, text and any others) with the columns ``base`` and ``spans``, replaced if there.

    Both are arrays of (rank, start, end), ordered so, where rank is the kind's place in ``KINDS``; ``base`` has the
    certain spans, ``spans`` those and what the trees add. The trees learn from up to ``sample_spans`` different
    matches; each kind's threshold is calibrated on all proposals held out. Null and empty texts have none. Repeated rows have the same spans.
    """
    docs = docs.drop("base", "spans")
    keyed = docs.select(F.col("doc_id"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
    found = stored(spans(keyed), "spans")
    every = found.where("sure").union(_added(found, sample_spans))
    rank = reduce(lambda c, k: c.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    span = F.struct(rank.alias("rank"), F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end"))
    gathered = every.groupBy(F.col("doc_id").alias("span_doc_id"), F.col("text_hash").alias("span_text_hash")).agg(
        F.array_sort(F.collect_set(F.when(F.col("sure"), span))).alias("base"), F.array_sort(F.collect_set(span)).alias("spans")
    )
    same = docs["doc_id"].eqNullSafe(F.col("span_doc_id")) & (F.xxhash64(docs["text"]) == F.col("span_text_hash"))
    none = F.array().cast("array<struct<rank:int,start:int,end:int>>")
    return docs.join(gathered, same, "left").select(
        *docs.columns, F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans")
    )


def written(found: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def amount(found: str, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(found, lambda s: s["rank"] == KINDS.index(kind))).cast("bigint")


def redacted() -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    kinds = F.array(*map(F.lit, KINDS))
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["rank"].alias("rank"))))

    def add(state: Column, s: Column) -> Column:
        kept = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        more = F.concat(state["done"], kept, F.lit("["), kinds[s["rank"]], F.lit("]"))
        return F.struct(
            F.when(s["start"] >= state["at"], more).otherwise(state["done"]).alias("done"),
            F.greatest(state["at"], s["end"]).alias("at"),
        )

    whole = F.aggregate(by_place, start, add, lambda s: F.concat(s["done"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return F.when(F.size("spans") == 0, F.col("text")).otherwise(whole)
