"""Personal data and secrets in texts, found by rules and by boosted trees over wider candidates.

Strict patterns with checks (Luhn digits, octets, digit counts) give the base
spans. A further rule finds secrets: long values that a word like token, key or
password introduces. High-recall generators also propose everything that looks
like an address, also a spelled-out one (name at site dot org), a long number or
a long mix of letters and digits, and passes the check of its kind. Gradient-boosted
trees learn how the candidates that the rules confirm differ from the rest.
The rest is unlabelled, not wrong: it may hold the same data in another
writing. So the trees do not see the signs that decide the rules: a phone
number's plus and country code, a card's separators, an address's alphabet and
signs, what stands before a secret. A
candidate that the rules miss is added where it scores like the confirmed ones
of its kind that were held out. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weftgraph.llm.storage import unit_hash
from weftgraph.session import shuffle_partitions
from weftgraph.sources.tables import saved

KINDS = ["email", "ip", "card", "phone"]
#: The kinds of all spans; those beside the base ones come last.
ALL_KINDS = [*KINDS, "secret"]
_SECRET_NAME = r"(?i:key|token|secret|password|passwd|credentials?)[\x22']?\s{0,3}[=:]\s{0,3}[\x22']?"
#: What either side of an address is taken to be made of: no blanks, quotes or brackets.
_PART = r"[^\s@\x22'<>(),;\[\]]"
#: Possessive loops and the look-behinds keep matching linear on very long runs of letters or digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": rf"(?<![A-Za-z0-9_+/-])(?<={_SECRET_NAME})[A-Za-z0-9_+/-]{{16,}}+=*+",
    "like_address": rf"(?:(?<!{_PART})|\G){_PART}++@{_PART}++",
    "spelled_address": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++[\x20(\[]{1,3}at[\x20)\]]{1,3}[A-Za-z0-9-]++(?:[\x20(\[]{1,3}dot[\x20)\]]{1,3}[A-Za-z0-9-]++)++",
    "like_number": r"\(?[0-9][\x20().0-9-]{5,}[0-9]",
    "like_secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}+=*+",
}
#: What a text must hold for a pattern to be tried.
NEEDS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9][\x20-]?[0-9][\x20-]?[0-9]",
    "phone": r"\+[0-9]",
    "secret": rf"{_SECRET_NAME}[A-Za-z0-9_+/-]{{16}}",
    "like_address": "@",
    "spelled_address": r"[\x20(\[]dot[\x20)\]]",
    "like_number": r"[0-9][\x20().0-9-]{5}",
    "like_secret": r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16}",
}
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A country code that something separates from the rest of the number.
_COUNTRY_CODE = r"^[0-9]{1,3}(?:[\x20.-]+|(?=\())"
FEATURES = ["size", "digits", "blanks", "dots", "dashes", "brackets", "letters", "groups", "after_word", "after_digit", "after_blank", "address", "octets", "card", "secret"]


def _matches(text: Column, name: str) -> Column:
    """The matches of a pattern in order, each with the length and end of the text since the last one."""
    pattern = F.lit(PATTERNS[name])
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"), F.split(text, PATTERNS[name], -1).alias("gap"))
    rows = F.transform(pairs, lambda z: F.struct(z["found"].alias("found"), F.length(z["gap"]).alias("gap"), F.right(z["gap"], F.lit(2)).alias("before")))
    return F.when(F.rlike(text, F.lit(NEEDS[name])), F.filter(rows, lambda z: z["found"].isNotNull()))


def _placed(hits: DataFrame) -> DataFrame:
    """One row (row, name, found, before, start, end) for each match; code points, end exclusive."""
    each = None
    for name in PATTERNS:
        one = hits.select("row", F.lit(name).alias("name"), F.posexplode(name).alias("at", "hit")).select("row", "name", "at", "hit.*")
        each = one if each is None else each.unionAll(one)
    so_far = Window.partitionBy("row", "name").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return each.withColumn("end", end).withColumn("start", F.col("end") - F.length("found")).drop("at", "gap")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _mixed(found: Column) -> Column:
    """Whether letters and digits alternate, as they hardly do in words, dates and file names."""
    return F.rlike(found, F.lit(r"(?:[A-Za-z]+[0-9]+){3}|(?:[0-9]+[A-Za-z]+){3}"))


def _confirmed(name: Column, found: Column) -> Column:
    """Whether a rule's match passes its kind's check."""
    digits = _digits(found)
    count = F.length(digits)
    return (
        (name == "email")
        | (name == "ip") & F.rlike(found, F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        | (name == "card") & count.between(13, 19) & F.call_function("luhn_check", F.when(name == "card", digits))
        | (name == "phone") & count.between(9, 15)
        | (name == "secret") & _mixed(found)
    )


def _count(found: Column, kept: str) -> Column:
    return F.length(F.regexp_replace(found, f"[^{kept}]", "")).cast("double")


def _described(spans: DataFrame) -> DataFrame:
    """Candidates that pass the check of a kind, with that kind and the trees' features."""
    signs = F.regexp_replace(F.regexp_replace("found", r"[\x20(\[]+at[\x20)\]]+", "@"), r"[\x20(\[]+dot[\x20)\]]+", ".")
    found = F.when(F.col("name") == "spelled_address", signs).otherwise(F.col("found"))
    digits = _digits(found)
    before = F.regexp_replace("before", r"\+$", "")
    luhn = F.coalesce(F.call_function("luhn_check", F.when(F.length(digits).between(13, 19), digits)), F.lit(False))
    kind = (
        F.when(F.col("name") == "like_secret", F.when(_mixed(found), "secret"))
        .when(F.contains(found, F.lit("@")), F.when(F.rlike(found, F.lit(r"@[^.]+\.[^.]")), "email"))
        .when(F.rlike(found, F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")), "ip")
        .when(luhn, "card")
        .when(F.length(digits).between(9, 15), "phone")
    )
    card, secret = F.col("kind") == "card", F.col("kind") == "secret"
    features = {
        "size": F.least(F.length(F.when(card, digits).otherwise(found)), F.lit(80)),
        "digits": F.least(F.length(digits), F.lit(40)),
        **{name: F.when(card, 0).otherwise(_count(found, kept)) for name, kept in {"blanks": r"\x20", "dots": ".", "dashes": "-", "brackets": "()"}.items()},
        "letters": _count(found, r"\p{L}"),
        "groups": F.size(F.split(found, "[^0-9]+")),
        "after_word": ~secret & F.rlike(before, F.lit(r"\p{L}$")),
        "after_digit": ~secret & F.rlike(before, F.lit(r"[0-9]\W?$")),
        "after_blank": ~secret & (F.rlike(before, F.lit(r"\s$")) | (before == "")),
        "address": F.col("kind") == "email",
        "octets": F.col("kind") == "ip",
        "card": card,
        "secret": secret,
    }
    valid = spans.withColumn("kind", kind).where("kind is not null")
    return valid.select("row", "start", "end", "confirmed", "kind", *[c.cast("double").alias(n) for n, c in features.items()])


def _added(spans: DataFrame, recall: float) -> DataFrame | None:
    """Unconfirmed candidates that the trees accept, or None where there is nothing to learn from."""
    candidates = _described(spans)
    if candidates.select("confirmed").distinct().count() < 2:
        return None
    # Confirmed phone numbers are shown with and without their country code.
    writings = F.array_distinct(F.array("found", F.when(F.col("confirmed") & (F.col("name") == "like_number"), F.regexp_replace("found", _COUNTRY_CODE, "")).otherwise(F.col("found"))))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    shown = vectors.transform(_described(spans.withColumn("found", F.explode(writings))))
    examples = saved(shown.select("row", "kind", F.col("confirmed").cast("double").alias("label"), "features"), "candidates")
    examples = examples.repartition(shuffle_partitions(spans.sparkSession), "row")
    # Both sides of each kind weigh the same, however few of its candidates the rules confirm.
    sizes = examples.groupBy("kind", "label").agg((F.lit(1000.0) / F.count("*")).alias("weight"))
    examples = examples.join(F.broadcast(sizes), ["kind", "label"]).cache()
    fold = unit_hash("row", seed=11) < 0.7
    if examples.where(fold).select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1, weightCol="weight").fit(examples.where(fold))
    score = vector_to_array("probability")[1]
    # The score that the wanted share of each kind's held-out confirmed candidates reaches.
    tested = model.transform(examples.where(~fold & (F.col("label") == 1))).groupBy("kind").agg(F.percentile_approx(score, 1 - recall, 10_000).alias("least"))
    limits = {r["kind"]: r["least"] for r in tested.collect()}
    examples.unpersist()
    limit = F.lit(2.0)
    for kind, least in limits.items():
        limit = F.when(F.col("kind") == kind, F.lit(least)).otherwise(limit)
    accepted = model.transform(vectors.transform(candidates.where(~F.col("confirmed")))).where(score >= limit)
    earlier = F.max("end").over(Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    return accepted.select("row", "kind", "start", "end").withColumn("_reach", earlier).where("_reach is null or _reach <= start").drop("_reach")


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, in the order of kinds and starts."""
    names = F.array(*[F.lit(k) for k in ALL_KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"]), s["start"], s["end"])), ",")


def find(docs: DataFrame, key: str = "doc_id", text: str = "text", recall: float = 0.9) -> DataFrame:
    """One row (key, n_email, n_ip, n_card, n_phone, base_sha256, spans) for each row of ``docs``.

    The counts and the digest cover the base spans; ``spans`` lists these and
    the added ones, secrets among them, as ``kind:start:end``, in code points,
    end exclusive. Null and empty texts have no spans, and repeated rows are
    each given theirs. The trees learn from the candidates of
    seven in ten rows, and accept what scores no lower than the share ``recall`` of
    all confirmed ones in the other rows does.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    hits = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), *[_matches(content, n).alias(n) for n in PATTERNS]), "matches")
    placed = _placed(hits)
    base, rule = F.col("name").isin(KINDS), F.col("name").isin(ALL_KINDS)
    checked = placed.where(~rule | _confirmed(F.col("name"), F.col("found"))).withColumn("base", base)
    order = Window.partitionBy("row").orderBy("start")

    def meets(others: Column) -> Column:
        reach = F.max(F.when(others, F.col("end"))).over(order.rangeBetween(Window.unboundedPreceding, 0))
        following = F.min(F.when(others, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
        return F.coalesce(reach > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))

    met = checked.withColumn("_base", meets(F.col("base"))).withColumn("_secret", meets(F.col("name") == "secret"))
    own_kind = F.when(F.col("name").isin("secret", "like_secret"), F.col("_secret")).otherwise(F.col("_base"))
    # A candidate inside a span of another kind, such as digits in a secret, is none.
    met = met.withColumn("confirmed", own_kind).where(rule | F.col("confirmed") | ~(F.col("_base") | F.col("_secret")))
    spans = saved(met.drop("_base", "_secret"), "spans")
    number = F.array_position(F.array(*[F.lit(k) for k in ALL_KINDS]), F.col("kind")).cast("int")
    own = spans.where(rule).select("row", F.col("name").alias("kind"), "start", "end", "base")
    added = _added(spans.where(~rule), recall)
    every = own if added is None else own.unionAll(added.select("row", "kind", "start", "end", F.lit(False).alias("base")))
    span = F.struct(number.alias("kind"), "start", "end")
    counts = [F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS]
    lists = every.groupBy("row").agg(*counts, F.collect_list(F.when(F.col("base"), span)).alias("rules"), F.collect_list(span).alias("all"))
    return hits.select("row", "key").join(lists, "row", "left").select(
        F.col("key").alias(key),
        *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.coalesce(_joined(F.col("rules")), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_joined(F.col("all")), F.lit("")).alias("spans"),
    )
