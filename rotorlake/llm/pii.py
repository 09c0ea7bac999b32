"""Detect and redact PII by bootstrapping from seeds (based on Agichtein and Gravano, 2000).

Seeds are addresses, numbers and secrets that can be identified by format alone. A mention's
patterns are the words that precede it. Each round over the graph of patterns and distinct values
marks patterns that mostly precede known values as trusted, then adds the values that follow trusted
patterns to the known set. For example, seeds like +1 202 555 0100 make "phone number" a trusted
pattern, which then identifies 0202-555-0199.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotorlake.functions.names import make_unique_names
from rotorlake.llm.bloom import BloomFilter
from rotorlake.llm.corpus import read_corpus, row_key
from rotorlake.llm.expressions import let, merged_ranges
from rotorlake.llm.pii_mentions import CANDIDATE_KIND, KINDS, extract_mentions
from rotorlake.llm.storage import Store, store, temporary_store

BASE_KINDS = KINDS[:4]

# Accept a value only if at least this fraction of its contexts is trusted, to avoid flagging
# common tokens.
_TRUSTED_CONTEXT_FRACTION = 1 / 3


def _bootstrap_pii_values(
    mentions: DataFrame, rounds: int, min_confidence: float, materialise: Store
) -> DataFrame:
    """Return `value` and `confidence` for the seeds and the values bootstrapped from them.

    A pattern's confidence is the mean confidence of its values, smoothed with one extra unknown
    value. A discovered value inherits the confidence of its best pattern, so confidence decays with
    distance from the seeds.
    """
    confidence = F.col("confidence")
    contexts = mentions.groupBy("value", "context").agg(
        F.max(F.when(F.col("kind") != CANDIDATE_KIND, 1.0)).alias("given")
    )
    patterns = F.array_distinct(
        F.array("context", F.substring_index("context", " ", -1))
    )
    graph = materialise(contexts.withColumn("pattern", F.explode(patterns)))
    edges = graph.filter(F.col("pattern") != "").select("pattern", "value").distinct()
    known_values = materialise(
        graph.groupBy("value").agg(F.max("given").alias("confidence")).dropna()
    )
    n_known = known_values.count()
    for _ in range(rounds):
        trusted_patterns = (
            edges.join(known_values, "value", "left")
            .groupBy("pattern")
            .agg((F.sum(confidence) / (F.count("*") + 1)).alias("confidence"))
            .filter(confidence >= min_confidence)
        )
        has_support = F.count(confidence) >= F.count("*") * _TRUSTED_CONTEXT_FRACTION
        known_values = materialise(
            graph.join(materialise(trusted_patterns), "pattern", "left")
            .groupBy("value", "context")
            .agg(F.max("given").alias("given"), F.max(confidence).alias("confidence"))
            .groupBy("value")
            .agg(
                F.coalesce(
                    F.max("given"), F.when(has_support, F.max(confidence))
                ).alias("confidence")
            )
            .dropna()
        )
        n_previous = n_known
        n_known = known_values.count()
        if n_known == n_previous:
            break
    return known_values


def _find_spans(documents: DataFrame, rounds: int, min_confidence: float) -> DataFrame:
    """Return `key` and `spans` for each document that contains PII."""
    with temporary_store(documents.sparkSession) as materialise:
        mentions = materialise(extract_mentions(documents))
        known_values = _bootstrap_pii_values(
            mentions, rounds, min_confidence, materialise
        )
        discovered = mentions.filter(F.col("kind") == CANDIDATE_KIND).join(
            known_values, "value", "left_semi"
        )
        accepted = mentions.filter(F.col("kind") != CANDIDATE_KIND).unionByName(
            discovered
        )
        span = F.struct("kind", "start", "end", "byte_end").alias("span")
        ranked_span = F.struct(F.array_position(F.lit(KINDS), F.col("kind")), span)
        spans = F.sort_array(F.collect_list(ranked_span))["span"]
        return store(accepted.groupBy("key").agg(spans.alias("spans")))


def find_personal_data(
    documents: DataFrame, rounds: int = 3, min_confidence: float = 0.7
) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, sorted by kind in `KINDS` order, then by start.

    Each span has a `kind`, a `start` and exclusive `end` in code points, and a `byte_end`. Seeds of
    different kinds may overlap and are always retained. Discovered values have kind `identifier`.

    Null or empty texts have no spans, and texts are never truncated. Duplicate rows and rows with
    null or shared IDs each get the spans of their own text. Repeated mentions count only once
    towards a pattern's confidence. The `min_confidence` threshold is inclusive. Other columns are
    ignored, and empty input produces empty output.
    """
    doc_spans = _find_spans(documents, rounds, min_confidence)
    joined = documents.select(row_key().alias("key")).join(doc_spans, "key", "left")
    empty_spans = F.array().cast(doc_spans.schema["spans"].dataType)
    return joined.select("key.doc_id", F.coalesce("spans", empty_spans).alias("spans"))


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with a label for its kind.

    Spans are ASCII, so their byte offsets can be derived from `byte_end` and their length. Slicing
    by bytes avoids scanning the string for character positions.
    """

    def build_start_marker(span: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
        return F.struct(
            (span.byte_end - span.end + span.start).alias("at"), label.alias("label")
        )

    def replace_ranges(text_bytes: Column, ranges: Column) -> Column:
        def slice_gap(end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ranges, index - 1)["last"].at, F.lit(0))
            return F.substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            )

        segments = F.transform(
            ranges["first"],
            lambda marker, index: F.concat(slice_gap(marker.at, index), marker.label),
        )
        return F.concat(
            F.array_join(segments, ""), slice_gap(F.length(text_bytes), F.size(ranges))
        )

    end_markers = F.transform(spans, lambda span: F.struct(span.byte_end.alias("at")))
    ranges = merged_ranges(F.transform(spans, build_start_marker), end_markers)
    text_bytes = F.make_valid_utf8(text).cast("binary")
    return let(
        text_bytes,
        lambda text_bytes: let(
            ranges, lambda ranges: replace_ranges(text_bytes, ranges)
        ),
    )


def redact_personal_data(
    documents: DataFrame, rounds: int = 3, min_confidence: float = 0.7
) -> DataFrame:
    """Replace each PII span in `text` with a label such as `[EMAIL]`, keeping all rows and columns.

    Overlapping or adjacent spans are merged and take the first span's label. Texts without PII are
    unchanged, and a Bloom filter lets them skip the shuffle.
    """
    key_col, spans_col = make_unique_names(["key", "spans"], documents.columns)
    doc_spans = _find_spans(documents, rounds, min_confidence).toDF(key_col, spans_col)
    candidate_docs, clean_docs = BloomFilter.of(doc_spans, f"{key_col}.doc_id").split(
        documents, "doc_id"
    )
    joined = candidate_docs.withColumn(key_col, row_key()).join(
        doc_spans, key_col, "left"
    )
    redacted = F.when(
        F.col(spans_col).isNotNull(), _redact_spans(F.col("text"), F.col(spans_col))
    )
    return (
        joined.withColumn("text", F.coalesce(redacted, "text"))
        .drop(key_col, spans_col)
        .union(clean_docs)
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the four base kinds, plus all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
