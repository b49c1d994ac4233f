"""Finds personal data and the terms that give it away, and takes both out of texts.

Email addresses, IP addresses, card numbers and phone numbers are found by pattern. A person can also be
known by other words of a text with such an entity. Most entities stand in one text only, which tells nothing
about a word's use, so terms are weighed against groups of entities: the same entity, the same mail domain,
network, card issuer or dialling area, and the same kind. A term discloses a group if

* at least ``LEAST_TEXTS`` different texts have both,
* of all documents with the term, a share of ``DISCLOSURE`` or more have the group, and
* the term gives ``INFORMATION`` or more of what there is to know about whether a document has the group:
  their pointwise mutual information, smoothed, as a share of the group's own information. So common words
  disclose nothing where most documents have an entity.

A disclosing term is sensitive wherever it stands in a text that has the group.

All work is Spark SQL. A null or empty text has no findings. Findings depend on the text alone, so rows with
repeated or missing ids are treated like any others.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, stored

DISCLOSURE = 0.5
INFORMATION = 0.5
LEAST_TEXTS = 3
TERM = r"\p{L}{3,}+"
NO_TERM_BEFORE, NO_TERM_AFTER = r"(?<!\p{L})", r"(?!\p{L})"
TERM_KIND = "term"

MATCHES = "array<struct<start:int,end:int,value:string>>"
ENTITIES = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


#: For each kind: a quick pattern that every text with a match has, the pattern, and what else a match must
#: satisfy. Possessive repeats match the same as plain ones here and cannot overflow the stack.
KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255),
    ),
    "card": (
        r"[0-9](?:[\x20-]?[0-9]){15}",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value)),
    ),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: F.length(_digits(value)).between(8, 15)),
}


#: For each kind: what is the same however an entity is written, and the larger group it belongs to.
GROUPS: dict[str, tuple[Callable[[Column], Column], Callable[[Column], Column]]] = {
    "email": (F.lower, lambda value: F.substring_index(F.lower(value), "@", -1)),
    "ip": (lambda value: value, lambda value: F.substring_index(value, ".", 2)),
    "card": (_digits, lambda value: F.left(_digits(value), F.lit(6))),
    "phone": (_digits, lambda value: F.left(_digits(value), F.length(_digits(value)) - 7)),
}


def located(text: Column, pattern: str | Column) -> Column:
    """Matches with start and end in characters.

    Splitting by a pattern gives what lies between its matches, so lengths add up to positions.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    rows = F.zip_with(found, between, lambda v, b: F.struct(v.alias("v"), b.alias("b")))

    def step(state: Column, row: Column) -> Column:
        start = state["at"] + F.length(row["b"])
        end = start + F.length(row["v"])
        match = F.struct(start.alias("start"), end.alias("end"), row["v"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(match)).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("found"))
    return F.aggregate(F.filter(rows, lambda row: row["v"].isNotNull()), begin, step)["found"]


def entities(text: Column) -> Column:
    """All entities of a text, by kind and then position."""

    def of_kind(kind: str, sign: str, pattern: str, valid: Callable[[Column], Column]) -> Column:
        found = F.filter(located(text, pattern), lambda m: valid(m["value"]))
        columns = ["start", "end", "value"]
        named = F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), *(m[c].alias(c) for c in columns)))
        return F.when(text.rlike(sign), named.cast(ENTITIES)).otherwise(F.array().cast(ENTITIES))

    return F.concat(*(of_kind(kind, *rule) for kind, rule in KINDS.items()))


def blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of each span, so that all else stays where it is."""

    def step(out: Column, span: Column) -> Column:
        blank = F.repeat(F.lit(" "), span["end"] - span["start"])
        return F.concat(F.substr(out, F.lit(1), span["start"]), blank, F.substr(out, span["end"] + 1))

    return F.aggregate(spans, text, step)


def words(text: Column) -> Column:
    """The distinct terms of a text."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def groups(entity: Column) -> Column:
    """The groups of an entity, from the entity itself to its kind."""
    kind, value = entity["kind"], entity["value"]
    named = F.array(kind)
    for name, (same, larger) in GROUPS.items():
        each = F.array(kind, F.concat_ws(" in ", kind, larger(value)), F.concat_ws(" ", kind, same(value)))
        named = F.when(kind == name, each).otherwise(named)
    return named


def recurring_groups(texts: DataFrame) -> DataFrame:
    """The groups that enough different texts have to judge a term by, with the number of their documents."""
    grouped = texts.select("copies", F.explode("groups").alias("group"))
    sizes = grouped.groupBy("group").agg(F.sum("copies").alias("size"), F.count("*").alias("texts"))
    return sizes.where(F.col("texts") >= LEAST_TEXTS).drop("texts")


def likely_terms(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Terms that could disclose some group, with the number of documents that have them.

    No group has more of a term's documents than all texts with an entity together. So a term falls out here if
    these are too few, before it is paired with any group.
    """
    nothing = F.lit(0).cast("long")
    counts = docs.select(F.explode(words(F.col("text"))).alias("term"), F.lit(1).cast("long").alias("seen"), nothing.alias("held"), nothing.alias("texts"))
    counts = counts.union(texts.select(F.explode("terms"), nothing, "copies", F.lit(1)))
    counts = counts.union(texts.select(F.explode("inside"), -F.col("copies"), nothing, nothing))
    counts = counts.groupBy("term").agg(*(F.sum(name).alias(name) for name in ("seen", "held", "texts")))
    return counts.where((F.col("texts") >= LEAST_TEXTS) & (F.col("held") >= DISCLOSURE * F.col("seen"))).select("term", "seen")


def disclosed(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """For each text, the ``sensitive`` terms that disclose one of its groups.

    ``texts`` has each different text with an entity once, with its ``copies``, the ``groups`` of its entities, its
    ``terms``, and as ``inside`` those that stand only within an entity and so do not count as seen.
    """
    sizes, likely = stored(recurring_groups(texts), "groups"), stored(likely_terms(docs, texts), "likely-terms")
    groups = texts.select("text_key", "copies", F.explode("groups").alias("group")).join(sizes, "group", "left_semi")
    terms = texts.select("text_key", F.explode("terms").alias("term")).join(likely, "term", "left_semi")
    pairs = stored(groups.join(terms, "text_key"), "group-terms")
    together = pairs.groupBy("group", "term").agg(F.sum("copies").alias("together"), F.count("*").alias("texts"))
    together = together.where(F.col("texts") >= LEAST_TEXTS).join(likely, "term").join(sizes, "group")
    usual = F.col("size") / F.lit(float(docs.count()))
    known = (F.col("together") + usual) / (F.col("seen") + 1)
    informs = F.log(known / usual) >= -INFORMATION * F.log(usual)
    revealing = together.where((F.col("together") >= DISCLOSURE * F.col("seen")) & informs & (usual < 1)).select("group", "term")
    return pairs.join(revealing, ["group", "term"], "left_semi").groupBy("text_key").agg(F.collect_set("term").alias("sensitive"))


def findings(docs: DataFrame) -> DataFrame:
    """Per document: its ``entities``, and as ``terms`` the places of terms that disclose one of them."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.xxhash64(text).alias("text_key"), entities(text).alias("entities"), text.alias("text"))
    rest = F.when(F.size("entities") > 0, blanked(F.col("text"), F.col("entities"))).alias("rest")
    found = stored(found.select("doc_id", "text_key", "entities", rest), "entities")
    texts = found.where("rest is not null").groupBy("text_key").agg(
        F.count("*").alias("copies"), F.first("entities").alias("entities"), F.first("rest").alias("rest")
    )
    values = F.array_join(F.transform("entities", lambda e: e["value"]), " ")
    texts = texts.select(
        "text_key", "copies", "rest", F.array_distinct(F.flatten(F.transform("entities", groups))).alias("groups"),
        words(F.col("rest")).alias("terms"), F.array_except(words(values), words(F.col("rest"))).alias("inside"),
    )
    texts = stored(texts, "entity-texts")
    written = F.array_distinct(F.regexp_extract_all("rest", F.lit(TERM), F.lit(0)))
    written = F.filter(written, lambda word: F.array_contains("sensitive", F.lower(word)))
    pattern = F.concat(F.lit(NO_TERM_BEFORE + "(?:"), F.array_join(written, "|"), F.lit(")" + NO_TERM_AFTER))
    places = F.transform(located(F.col("rest"), F.col("pattern")), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    terms = texts.join(disclosed(docs, texts), "text_key").select("text_key", "rest", pattern.alias("pattern")).select("text_key", places.alias("terms"))
    return found.drop("rest").join(stored(terms, "sensitive-terms"), "text_key", "left")


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def all_spans() -> Column:
    """Entities and sensitive terms of a row of ``findings`` in one list."""
    short = lambda kind: lambda s: F.struct((s["kind"] if kind is None else F.lit(kind)).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    terms = F.coalesce("terms", F.array().cast("array<struct<start:int,end:int>>"))
    return F.concat(F.transform("entities", short(None)), F.transform(terms, short(TERM_KIND)))


def redact(text: Column, spans: Column) -> Column:
    """Write ``[kind]`` in place of each span; a span that starts within another goes with it."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("back"), s["kind"].alias("kind"))))

    def step(state: Column, span: Column) -> Column:
        end, inside = -span["back"], span["start"] < state["at"]
        label = F.concat(F.lit("["), span["kind"], F.lit("]"))
        kept = F.substr(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(
            F.greatest(end, state["at"]).alias("at"),
            F.when(inside, state["out"]).otherwise(F.concat(state["out"], kept, label)).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, step, lambda state: F.concat(state["out"], F.substr(text, state["at"] + 1)))


def sanitise(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data taken out of ``text``."""
    found = findings(docs).where((F.size("entities") > 0) | F.col("terms").isNotNull())
    spans = found.select(F.col("text_key").alias("_key"), all_spans().alias("_spans")).groupBy("_key").agg(F.max("_spans").alias("_spans"))
    keyed = docs.withColumn("_key", F.xxhash64(F.coalesce("text", F.lit(""))))
    clean = keyed.join(stored(spans, "spans"), "_key", "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("_spans")))
    return clean.withColumn("text", text).select(docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    count = lambda kind: F.size(F.filter("entities", lambda e: e["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return findings(documents(spark, data_dir)).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.col("entities")), 256).alias("base_sha256"), listed(all_spans()).alias("spans")
    )
