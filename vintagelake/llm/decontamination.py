"""Benchmark decontamination by phrase search in a positional inverted index of the training texts.

The index is built once and serves any benchmark. A search starts from the postings of each phrase's rarest
term and intersects them with the lists of its other terms, moved back by their offsets in the phrase.
Terms are stored as 64-bit hashes, which are much cheaper to sort, write and join than strings.
Only built-in functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelake.llm.dataflow import lookup_join, get_shuffle_partitions, store
from vintagelake.llm.documents import document_key, to_keyed_rows, null_to_empty

WINDOW_WORDS = 13
# A document is contaminated once one word in this many is hit.
CONTAMINATION_THRESHOLD_DIVISOR = 20

_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
# Posted after a document's last word, so that the index also knows all documents and their lengths.
_END_SENTINEL = ""


def extract_words(text: Column) -> Column:
    """The runs of ASCII letters, digits and characters beyond ASCII."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def term_of(word: Column) -> Column:
    """The hash of a word with A to Z in lower case. ``lower`` is much faster, but would change other letters too."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.xxhash64(
        F.when(is_ascii, F.lower(word)).otherwise(
            F.translate(word, ascii_uppercase, ascii_lowercase)
        )
    )


def build_index(docs: DataFrame, n_segments: int | None = None) -> DataFrame:
    """Store the postings ``term, doc, position`` of every word of every text.

    As in a search engine, the index is partitioned by document: each task inverts its texts into a segment in
    which a term's postings lie together. No posting is shuffled, and no frequent term ends up in one task.
    Sorting takes ten times the room of the text, so the texts are first dealt evenly over ``n_segments``, by
    default two per shuffle partition. ``doc`` numbers the rows; only a row's end posting carries its ``key``.
    """
    dealt = docs.select(document_key().alias("key"), "text").repartition(
        n_segments or 2 * get_shuffle_partitions(docs)
    )
    numbered = dealt.withColumn("doc", F.monotonically_increasing_id())
    words = F.posexplode(
        F.array_append(extract_words(null_to_empty()), _END_SENTINEL)
    ).alias("position", "word")
    postings = numbered.select("doc", "key", words).select(
        term_of(F.col("word")).alias("term"),
        "doc",
        "position",
        F.when(F.col("word") == _END_SENTINEL, F.col("key")).alias("key"),
    )
    return store(postings.sortWithinPartitions("term"))


def find_phrases(index: DataFrame, items: DataFrame, slop: int = 0) -> DataFrame:
    """Where the whole texts of ``items`` (``item_id, text``) occur: ``item_id, doc_id, start, length``, in words.

    ``index`` comes from :func:`build_index`, and may have been saved and read again. See :func:`search` for
    ``slop``. An item without words occurs nowhere, a repeated item counts once, and a repeated row matches again.
    """
    found = search(
        index,
        items.select("item_id", extract_words(null_to_empty()).alias("words")),
        slop,
    )
    return found.join(_get_document_lengths(index), "doc").select(
        "item_id", "key.doc_id", "start", "length"
    )


def search(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """All occurrences of the ``phrases`` (``item_id, words``), as ``item_id, doc, start, length``.

    With ``slop``, a phrase also matches where each of its words stands at most that many positions from
    where the rarest word puts it, which finds passages with words inserted or swapped. ``start`` is the
    position that the rarest word implies for the first.
    """
    if slop < 0:
        raise ValueError("slop must be at least 0")
    wanted = phrases.filter(F.size("words") > 0).select(
        "item_id", F.transform("words", term_of).alias("terms")
    )
    numbered = store(
        wanted.distinct().withColumn("phrase", F.monotonically_increasing_id())
    )
    steps = store(_rank_terms_by_rarity(index, numbered))

    anchors = lookup_join(index, steps.filter("rank = 1"), "term", ["doc"])
    candidates = anchors.select(
        "phrase", "doc", (F.col("position") - F.col("offset")).alias("start")
    )
    paired = store(
        _intersect_postings(store(candidates), index, steps.filter("rank = 2"), slop)
    )
    # Few documents are left now, and the long lists of frequent terms are needed for those only.
    of_paired = lookup_join(
        index, paired.select("doc").distinct(), "doc", ["doc"], "left_semi"
    )
    matches = store(
        _intersect_postings(paired, of_paired, steps.filter("rank > 2"), slop)
    )

    described = numbered.select("phrase", "item_id", F.size("terms").alias("length"))
    return lookup_join(matches, described, "phrase", ["doc"]).select(
        "item_id", "doc", "start", "length"
    )


def _rank_terms_by_rarity(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase, offset, term, rank``, where rank 1 is the phrase's term with the fewest postings."""
    steps = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
    lists = lookup_join(
        index, steps.select("term").distinct(), "term", ["doc"], "left_semi"
    )
    counted = lookup_join(
        steps, store(lists.groupBy("term").count()), "term", ["phrase"], "left"
    )
    rank = F.row_number().over(
        Window.partitionBy("phrase").orderBy(F.asc_nulls_first("count"), "offset")
    )
    return counted.select("phrase", "offset", "term", rank.alias("rank"))


def _intersect_postings(
    candidates: DataFrame, index: DataFrame, steps: DataFrame, slop: int
) -> DataFrame:
    """The candidates that have a posting for each of their phrase's ``steps``."""
    expected = lookup_join(candidates, steps, "phrase", ["doc"]).withColumn(
        "position", F.expr("start + offset")
    )
    lists = lookup_join(
        index, steps.select("term").distinct(), "term", ["doc"], "left_semi"
    )
    if slop:
        lists = lists.withColumn(
            "position",
            F.explode(F.sequence(F.col("position") - slop, F.col("position") + slop)),
        )
    unmet = expected.join(lists, ["position", "doc", "term"], "left_anti")
    return candidates.join(unmet, ["phrase", "doc", "start"], "left_anti")


def build_benchmark_ngrams(
    benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """``item_id`` as a string, and each run of ``window`` of its ``words``. A shorter item is one window."""
    if window < 1:
        raise ValueError("window must be at least 1")
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
        extract_words(null_to_empty()).alias("words"),
    )
    firsts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return items.withColumn("first", F.explode(firsts)).select(
        "item_id", F.slice("words", F.col("first"), window).alias("words")
    )


def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``n_hit``, the sorted ``items``, their ``matches`` and ``contaminated``.

    A word is hit if it lies in an occurrence of a window of a ``benchmark`` item (``item_id, text``). A document
    is contaminated if it has hits and they are at least a twentieth of its words.

    Null and empty texts have no words, on either side, and long ones are indexed whole. Every row is judged by
    its own text, also under a null or repeated id. Items with one id are one item, and a null id is the
    empty string. Other columns are ignored. No documents give no rows; no items leave all documents clean.
    """
    return measure_contamination_from_index(build_index(docs), benchmark, window, slop)


def measure_contamination_from_index(
    index: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """As :func:`measure_contamination`, from a kept :func:`build_index`, so that a new benchmark needs no texts."""
    measured = _compute_contamination(index, benchmark, window, slop)
    return measured.select("key.doc_id", *measured.drop("key").columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """The rows that :func:`measure_contamination` finds clean, with all their columns."""
    contaminated = _compute_contamination(
        build_index(docs), benchmark, window, slop
    ).filter("contaminated")
    keys = store(contaminated.selectExpr("key AS doc").distinct())
    return lookup_join(to_keyed_rows(docs), keys, "doc", ["doc"], "left_anti").select(
        "row.*"
    )


def _get_document_lengths(index: DataFrame) -> DataFrame:
    ends = index.filter(F.col("term") == term_of(F.lit(_END_SENTINEL)))
    return ends.selectExpr("doc", "key", "bigint(position) AS n_words")


def _compute_contamination(
    index: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> DataFrame:
    found = search(index, build_benchmark_ngrams(benchmark, window), slop).groupBy(
        "doc"
    )
    hits = found.agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("matches"),
    )
    listed = (
        _get_document_lengths(index)
        .join(hits, "doc", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("items", "matches")}
        )
    )
    covered = F.flatten(
        F.transform(
            "matches",
            lambda match: F.sequence(match.start, match.start + match.length - 1),
        )
    )
    n_hit = F.size(
        F.filter(
            F.array_distinct(covered),
            lambda position: position.between(0, F.col("n_words") - 1),
        )
    )
    counted = listed.select(
        "key", "n_words", n_hit.cast("bigint").alias("n_hit"), "items", "matches"
    )
    return counted.withColumn(
        "contaminated",
        F.expr(f"n_hit > 0 AND {CONTAMINATION_THRESHOLD_DIVISOR} * n_hit >= n_words"),
    )
