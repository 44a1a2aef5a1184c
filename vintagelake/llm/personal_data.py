"""Personal data: validated formats seed a bootstrap that learns where identifiers stand and finds more.

Instances (distinct values) and lexical patterns (their neighbouring words and their shape) form a graph.
A pattern is as confident as the instances it matches are known to be personal; confident patterns admit
their other instances, whose contexts support further patterns. Only built-in functions are used.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.llm.dataflow import lookup_join, store
from vintagelake.llm.documents import document_key

# The formats, in the order that sorts spans with one start. Possessive repeats and look-behinds keep the
# search linear and off the call stack on very long runs; the matches are those of the plain expressions.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_PII_TYPE = "identifier"
PII_TYPES = (*PII_PATTERNS, DISCOVERED_PII_TYPE)

# What could be an identifier: a token of six or more characters, four of them digits.
_CANDIDATE_PATTERN = (
    r"(?<![\w./+-])(?=(?:[A-Za-z_./+-]*+[0-9]){4})[A-Za-z0-9][\w./+-]{4,}[A-Za-z0-9]"
)
# Labels by which a text itself declares the next value personal or secret.
_SENSITIVE_KEY_PATTERN = (
    r"""(?:password|passport|ssn|iban|secret|token|api[ _-]?key)["']? ?[:=] ?["']?\z"""
)
_CONTEXT_CHARS = 64
# Unseen counter-examples assumed for every pattern, so that a few lucky matches give no confidence.
_CONFIDENCE_SMOOTHING = 2
_SCORE_TYPE = "decimal(7, 6)"


class PiiFindings(NamedTuple):
    """``documents``: ``doc_id`` and its ``spans`` of ``start, kind, end, confidence``, by start and kind.

    ``patterns``: each accepted ``pattern`` with its ``confidence`` and numbers of ``known`` and all ``instances``.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.6,
    min_support: int = 5,
    max_iterations: int = 3,
) -> PiiFindings:
    """Find e-mail and IP addresses, card and phone numbers, and further identifiers in like contexts.

    The seeds are the valid matches of :data:`FORMATS`, values behind a label such as ``password:``, and any
    ``value`` in ``seeds``. A pattern is accepted with ``min_support`` known instances and a mean instance
    score of ``min_confidence``. A new instance keeps the score of the best pattern that admitted it, so trust
    fades with each of the ``max_iterations``. Instances count once, however often a text is copied.

    Offsets count code points and ends are exclusive. Valid matches are always reported; identifiers never
    overlap them. Null and empty texts have no spans, and long ones are searched whole. Every row gets a
    result from its own text, also under a null or repeated id. Other columns are ignored; no rows give none.
    """
    if max_iterations < 1:
        raise ValueError("max_iterations must be at least 1")
    mentions = store(_extract_mentions(docs))
    graph = store(
        mentions.select("instance", F.explode("patterns").alias("pattern")).distinct()
    )
    seeded = mentions.filter("seed").select("instance")
    if seeds is not None:
        seeded = seeded.union(seeds.select(_hash_instance("value")))
    known = store(seeded.distinct().withColumn("score", F.lit(1).cast(_SCORE_TYPE)))

    for _ in range(max_iterations):
        scored = _score_patterns(graph, known)
        patterns = store(
            scored.filter(
                (F.col("confidence") >= min_confidence)
                & (F.col("known") >= min_support)
            )
        )
        admitted = lookup_join(graph, patterns, "pattern", ["instance"]).groupBy(
            "instance"
        )
        found = store(
            admitted.agg(F.max("confidence").alias("score")).join(
                known, "instance", "left_anti"
            )
        )
        if found.isEmpty():
            break
        known = known.union(found)

    spans = lookup_join(mentions.drop("patterns"), known, "instance", ["doc"])
    return PiiFindings(_group_spans_by_document(docs, spans), patterns)


def _score_patterns(graph: DataFrame, known: DataFrame) -> DataFrame:
    return (
        lookup_join(graph, known, "instance", ["pattern"], "left")
        .groupBy("pattern")
        .agg(
            (F.sum("score") / (F.count("*") + _CONFIDENCE_SMOOTHING))
            .cast(_SCORE_TYPE)
            .alias("confidence"),
            F.count("score").alias("known"),
            F.count("*").alias("instances"),
        )
    )


def _group_spans_by_document(docs: DataFrame, spans: DataFrame) -> DataFrame:
    def named(span: Column) -> Column:
        return span.withField("kind", F.lit(list(PII_TYPES))[span.kind])

    span = F.struct(
        "start", "kind", "end", F.col("score").cast("double").alias("confidence")
    )
    listed = spans.groupBy("doc").agg(
        F.transform(F.array_sort(F.collect_list(span)), named).alias("spans")
    )
    every_row = docs.select(document_key()).join(listed, "doc", "left")
    return every_row.select("doc.doc_id", F.coalesce("spans", F.array()).alias("spans"))


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Valid matches, and the candidates that overlap none of them. ``kind`` is a place in :data:`KINDS`."""
    so_far = (
        Window.partitionBy("doc", "kind")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = (
        _extract_matches(docs)
        .distinct()
        .repartition("doc")
        .withColumn("end", F.sum("advance").over(so_far))
    )
    valid = placed.filter("valid").withColumn("start", F.col("end") - F.col("length"))

    formatted = F.col("kind") < len(PII_PATTERNS)
    within_document = Window.partitionBy("doc").rowsBetween(
        Window.unboundedPreceding, 0
    )
    last_end = F.max(F.when(formatted, F.col("end"))).over(
        within_document.orderBy("start", "kind")
    )
    next_start = F.min(F.when(formatted, F.col("start"))).over(
        within_document.orderBy(F.desc("start"), "kind")
    )
    overlaps = F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    apart = valid.withColumn("apart", formatted | ~overlaps).filter("apart")
    seed = (formatted | F.col("declared")).alias("seed")
    return apart.select("doc", "kind", "start", "end", "instance", "patterns", seed)


def _extract_matches(docs: DataFrame) -> DataFrame:
    """Every match of every kind, with its ``advance``: how far it ends after the previous one of its kind."""
    searches = [
        F.struct(
            F.regexp_extract_all("text", F.lit(regex), 0).alias("values"),
            F.split("text", regex).alias("gaps"),
        )
        for regex in (*PII_PATTERNS.values(), _CANDIDATE_PATTERN)
    ]
    texts = docs.filter(F.col("text").rlike("[0-9@]")).select(document_key(), "text")
    by_kind = texts.select(
        "doc", F.posexplode(F.array(*searches)).alias("kind", "search")
    )
    matches = by_kind.select(
        "doc",
        "kind",
        "search.gaps",
        F.posexplode("search.values").alias("number", "value"),
    )

    gap_before = F.get("gaps", "number")
    gap_after = F.get("gaps", F.col("number") + 1)
    in_context = matches.select(
        "doc",
        "kind",
        "number",
        "value",
        (F.length(gap_before) + F.length("value")).alias("advance"),
        F.lower(F.right(gap_before, F.lit(_CONTEXT_CHARS))).alias("before"),
        F.lower(F.left(gap_after, F.lit(_CONTEXT_CHARS))).alias("after"),
    )
    return in_context.select(
        "doc",
        "kind",
        "number",
        "advance",
        F.length("value").alias("length"),
        _is_valid(F.col("kind"), F.col("value")).alias("valid"),
        _hash_instance("value"),
        _build_context_patterns(F.col("before"), F.col("value"), F.col("after")).alias(
            "patterns"
        ),
        F.col("before").rlike(_SENSITIVE_KEY_PATTERN).alias("declared"),
    )


def _hash_instance(value: str) -> Column:
    return F.xxhash64(F.lower(value)).alias("instance")


def _build_context_patterns(before: Column, value: Column, after: Column) -> Column:
    """The one and two words on either side, with ``_`` for the value, and the value's shape, such as ``<a-9999>``."""

    def words(context: Column, regex: str) -> Column:
        return F.nullif(F.regexp_extract(context, regex, 1), F.lit(""))

    left = [
        F.concat(words(before, regex), F.lit(" _"))
        for regex in (r"(\S+) ?\z", r"(\S+ \S+) ?\z")
    ]
    right = [
        F.concat(F.lit("_ "), words(after, regex))
        for regex in (r"\A ?(\S+)", r"\A ?(\S+ \S+)")
    ]
    shape = F.regexp_replace(F.regexp_replace(value, "[A-Za-z]+", "a"), "[0-9]", "9")
    return F.array_compact(
        F.array(*left, *right, F.concat(F.lit("<"), shape, F.lit(">")))
    )


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_address = F.forall(
        F.split(value, r"\."),
        lambda part: part.rlike("^0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])$"),
    )
    return (
        F.when(kind == PII_TYPES.index("ip"), is_address)
        .when(
            kind == PII_TYPES.index("card"),
            F.length(digits).between(12, 19) & _passes_luhn(digits),
        )
        .when(kind == PII_TYPES.index("phone"), F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled, and the digits of all these add up to a multiple of ten."""
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, place: (F.ascii(digit) - 48) * (1 + place % 2),
    )
    return (
        F.aggregate(
            weighted,
            F.lit(0),
            lambda total, one: total + F.when(one > 9, one - 9).otherwise(one),
        )
        % 10
        == 0
    )
