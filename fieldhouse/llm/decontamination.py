"""Find benchmark passages in training documents with a positional inverted index.

The index has one posting (``term``, ``doc``, ``position``) for every word of the corpus. A *window*
of a benchmark item can only occur where the posting lists of its two rarest terms intersect after
adjusting for their offsets, so the long posting lists of common words are never shuffled. The few
remaining candidates are verified against the documents word by word. Only built-in functions are
used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    ceil,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    ifnull,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldhouse.llm.arrays import total_span_length, index_range, let, merge_spans, span
from fieldhouse.llm.documents import (
    KEY_TYPE,
    split_on_spaces,
    select_keyed_texts,
    lower_ascii,
    semi_join_documents,
    text_or_empty,
    anti_join_documents,
)
from fieldhouse.operators.frames import broadcast_if_small, large, aggregate_by_key
from fieldhouse.runtime import Keep, checkpoint, scratch_space

WINDOW_WORDS = 10
SLOP = 2

# Every non-alphanumeric ASCII character is a word separator. Listing them individually rather than
# as ranges lets the regex engine test them with a single lookup.
_SEPARATOR_CODES = [
    code for code in range(128) if not chr(code).isalnum() and chr(code) != " "
]
_SEPARATOR_PATTERN = "[{}]".format(
    "".join(rf"\x{code:02X}" for code in _SEPARATOR_CODES)
)
_BLOCK_POSITIONS = 32
_PASSAGE_WORDS = 256
_PROBE_KEYS = ["term", "partner", "gap"]
_FREQUENCY_BUCKET_EXPR = "int(log2(count))"


@dataclass(frozen=True)
class StoredIndex:
    """Term counts, and postings partitioned by frequency bucket (``commonness``), sorted by term."""

    postings: DataFrame
    counts: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredIndex":
        postings_schema = f"term long, doc {KEY_TYPE}, position int, commonness int"
        return cls(
            spark.read.schema(postings_schema).parquet(f"{path}/postings"),
            spark.read.schema("term long, count long").parquet(f"{path}/counts"),
        )


def build_index(docs: DataFrame) -> DataFrame:
    """Return the postings of all documents, in document order."""
    words = select_keyed_texts(docs).select(
        "doc", posexplode(_words(_fold_case(col("text"))))
    )
    return words.select(
        xxhash64("col").alias("term"), "doc", col("pos").alias("position")
    )


def write_index(docs: DataFrame, path: str) -> StoredIndex:
    """Write an index clustered by term, partitioned so that searches can prune frequent terms.

    This shuffles all postings, so it is only worthwhile when searching for several benchmarks.
    """
    spark = docs.sparkSession
    postings = build_index(docs)
    postings.groupBy("term").count().write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    buckets = broadcast_if_small(
        counts.selectExpr("term", f"{_FREQUENCY_BUCKET_EXPR} AS commonness")
    )
    clustered = postings.join(buckets, "term").orderBy(
        "commonness", "term", "doc", "position"
    )
    clustered.write.partitionBy("commonness").parquet(f"{path}/postings")
    return StoredIndex.open(spark, path)


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    index: StoredIndex | None = None,
) -> DataFrame:
    """Find the occurrences of each ``phrase``, a window of a benchmark ``text``, in each ``doc``.

    A window is ``window_words`` consecutive words, or all words of a shorter item, with ASCII
    letters lowercased. A match has the word positions ``start`` and ``end``, and is either ``exact``
    or a proximity match: with the phrase aligned on its rarest word, every other word is within
    ``slop`` positions of its expected position. If no ``index`` of ``docs`` is given, one is built
    and materialised for this search.
    """
    with scratch_space(docs.sparkSession) as persist:
        phrases = persist(
            _extract_benchmark_windows(benchmark, window_words)
            .select("phrase")
            .distinct()
        )
        words = phrases.select("phrase", posexplode("phrase").alias("offset", "word"))
        terms = words.select(
            "phrase", "offset", xxhash64(_fold_case(col("word"))).alias("term")
        )
        query_terms = broadcast_if_small(persist(terms.select("term").distinct()))
        if index is None:
            postings = persist(build_index(docs))
            counts = (
                postings.join(query_terms, "term", "left_semi").groupBy("term").count()
            )
            anchors = persist(_select_rarest_terms(terms, persist(counts)))
        else:
            anchors = persist(
                _select_rarest_terms(
                    terms, persist(index.counts.join(query_terms, "term", "left_semi"))
                )
            )
            anchor_counts = anchors.selectExpr("explode(counts) AS count")
            buckets = anchor_counts.selectExpr(
                f"collect_set({_FREQUENCY_BUCKET_EXPR})"
            ).first()[0]
            postings = index.postings.filter(col("commonness").isin(buckets))
        candidates = persist(
            _intersect_postings(postings.drop("commonness"), anchors, slop, persist)
        )
        passages = _extract_passages(
            select_keyed_texts(docs), candidates, window_words - 1 + slop, persist
        )
        return checkpoint(
            persist(
                _verify_candidates(passages, candidates, anchors, window_words, slop)
            )
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
    index: StoredIndex | None = None,
) -> DataFrame:
    """Aggregate :func:`find_matches` for a benchmark (``item_id``, ``text``) by document.

    Returns each row's ``doc_id`` and ``n_words``, the word ``spans`` covered by exact matches and
    their total length ``n_hit``, the sorted ``items`` with an exact match, and the ``near_items``
    with only proximity matches. Null and empty texts have no words in either input. Items that
    share an id are listed once; an item with a null id counts towards the spans but is not listed.
    Duplicate documents each get a result, and texts of any length are compared in short passages.
    Other columns are ignored, and an empty benchmark matches nothing.
    """
    matches = find_matches(docs, benchmark, window_words, slop, index)
    spans = (
        matches.filter("exact")
        .groupBy("doc", expr(f"start DIV {_PASSAGE_WORDS}"))
        .agg(merge_spans(collect_set(span(col("start"), col("end")))).alias("spans"))
        .groupBy("doc")
        .agg(merge_spans(flatten(collect_list("spans"))).alias("spans"))
    )
    items = (
        matches.select("doc", "phrase", "exact")
        .distinct()
        .join(
            large(_extract_benchmark_windows(benchmark, window_words).distinct()),
            "phrase",
        )
        .groupBy("doc")
        .agg(
            sort_array(collect_set(when(col("exact"), col("item_id")))).alias("items"),
            sort_array(collect_set("item_id")).alias("all_items"),
        )
    )
    n_words = size(_words(col("text"))).cast("long")
    joined = (
        select_keyed_texts(docs)
        .select("doc", "doc_id", n_words.alias("n_words"))
        .join(large(spans), "doc", "left")
        .join(large(items), "doc", "left")
        .withColumns(
            {name: ifnull(name, array()) for name in ("spans", "items", "all_items")}
        )
    )
    return joined.select(
        "doc_id",
        "n_words",
        "spans",
        total_span_length(col("spans")).alias("n_hit"),
        "items",
        array_except("all_items", "items").alias("near_items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop the rows that :func:`find_matches` matches, preserving all columns."""
    matched_keys = (
        find_matches(docs, benchmark, window_words, slop).select("doc").distinct()
    )
    return anti_join_documents(docs, checkpoint(matched_keys))


def _words(text: Column) -> Column:
    return split_on_spaces(regexp_replace(text, _SEPARATOR_PATTERN, " "))


def _fold_case(text: Column) -> Column:
    """Lowercase all letters for index terms, which is far cheaper than lowercasing only ASCII.

    Sigma is the only letter with a context-dependent lowercase, so it is normalised to one form.
    """
    return replace(lower(text), lit("ς"), lit("σ"))


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        n_windows = greatest(size(words) - window_words + 1, least(size(words), lit(1)))
        return transform(
            index_range(n_windows), lambda i: F.slice(words, i + 1, window_words)
        )

    return benchmark.select(
        "item_id",
        explode(let(_words(lower_ascii(text_or_empty())), build_windows)).alias(
            "phrase"
        ),
    )


def _select_rarest_terms(terms: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each phrase's anchors: its rarest ``term`` and its second-rarest ``partner``.

    ``offset`` is the term's position in the phrase, and ``gap`` is the partner's position relative
    to it. A single-word phrase uses that word as both. Phrases containing a word that is missing
    from the corpus are dropped.
    """
    ranked = sort_array(collect_list(struct("count", "offset", "term")))
    return (
        aggregate_by_key(
            terms.join(broadcast_if_small(counts), "term"), ["phrase"], ranked=ranked
        )
        .filter("size(ranked) = size(phrase)")
        .selectExpr(
            "phrase", "ranked[0] AS lead", "coalesce(get(ranked, 1), ranked[0]) AS next"
        )
        .selectExpr(
            "phrase",
            "lead.term",
            "lead.offset",
            "next.term AS partner",
            "next.offset - lead.offset AS gap",
            "array(lead.count, next.count) AS counts",
        )
    )


def _intersect_postings(
    postings: DataFrame, anchors: DataFrame, slop: int, persist: Keep
) -> DataFrame:
    """Find each ``doc`` and ``position`` where a term's partner is within ``slop`` of their gap.

    The posting lists are joined on short blocks of positions, so a text that repeats two words
    many times does not produce the cross product of their occurrences.
    """

    def block_id(position: Column) -> Column:
        return floor(position / _BLOCK_POSITIONS)

    probes = persist(anchors.select(_PROBE_KEYS).distinct())
    probe_terms = persist(
        probes.selectExpr("explode(array(term, partner)) AS term").distinct()
    )
    postings = persist(
        postings.join(broadcast_if_small(probe_terms), "term", "left_semi")
    )
    expected_position = col("position") + col("gap")
    lead_postings = postings.join(broadcast_if_small(probes), "term").withColumn(
        "block",
        explode(
            sequence(
                block_id(expected_position - slop), block_id(expected_position + slop)
            )
        ),
    )
    partner_terms = broadcast_if_small(probes.selectExpr("partner AS term"))
    partner_postings = postings.join(partner_terms, "term", "left_semi").toDF(
        "found", "found_in", "found_at"
    )
    join_condition = [
        col("found") == col("partner"),
        col("found_in") == col("doc"),
        block_id(col("found_at")) == col("block"),
        F.abs(col("found_at") - expected_position) <= slop,
    ]
    return (
        lead_postings.join(large(partner_postings), join_condition, "left_semi")
        .drop("block")
        .distinct()
    )


def _extract_passages(
    texts: DataFrame, candidates: DataFrame, margin: int, persist: Keep
) -> DataFrame:
    """Split candidate texts into numbered passages, extended by ``margin`` words on each side."""

    def split_passages(words: Column) -> Column:
        def build_passage(passage_id: Column) -> Column:
            start = greatest(passage_id * _PASSAGE_WORDS - margin, lit(0))
            text = array_join(
                F.slice(words, start + 1, _PASSAGE_WORDS + 2 * margin), " "
            )
            return struct(
                passage_id.alias("passage"), start.alias("opens_at"), text.alias("text")
            )

        return transform(
            index_range(ceil(size(words) / _PASSAGE_WORDS).cast("int")), build_passage
        )

    candidate_texts = semi_join_documents(
        texts, persist(candidates.select("doc").distinct())
    )
    return candidate_texts.select(
        "doc", inline(let(_words(col("text")), split_passages))
    )


def _verify_candidates(
    passages: DataFrame,
    candidates: DataFrame,
    anchors: DataFrame,
    window_words: int,
    slop: int,
) -> DataFrame:
    """Compare the words around each candidate position with the phrases anchored there."""
    margin = window_words - 1 + slop
    context_words = F.slice(
        split("text", " "), col("first") - col("opens_at") + 1, 2 * margin + 1
    )

    def matches_within(tolerance: int) -> Column:
        def is_near(word: Column, offset: Column) -> Column:
            expected_position = col("start") - col("first") + offset
            positions = sequence(
                expected_position - tolerance, expected_position + tolerance
            )
            return exists(
                positions, lambda position: get("around", position).eqNullSafe(word)
            )

        return array_min(transform("phrase", is_near))

    return (
        candidates.withColumn("passage", expr(f"int(position DIV {_PASSAGE_WORDS})"))
        .join(large(passages), ["doc", "passage"])
        .withColumn("first", greatest(col("position") - margin, lit(0)))
        .withColumn("around", split(lower_ascii(array_join(context_words, " ")), " "))
        .join(broadcast_if_small(anchors), _PROBE_KEYS)
        .withColumn("start", col("position") - col("offset"))
        .filter(matches_within(slop))
        .select(
            "doc",
            "phrase",
            greatest("start", lit(0)).alias("start"),
            (col("start") + size("phrase")).alias("end"),
            matches_within(0).alias("exact"),
        )
    )
