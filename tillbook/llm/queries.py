"""Predefined corpus queries over a data directory. Each is a function ``(spark, data_dir) -> DataFrame``.

Each query applies one operator to a full table with typical parameters. Large values such as text and token
IDs are returned as hashes. Queries that can be expressed in SQL have an equivalent DuckDB statement.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import contamination_report
from tillbook.llm.language import fit_language_model, with_language
from tillbook.llm.line_dedup import drop_repeated_lines
from tillbook.llm.minhash import SimilarityConfig, find_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import fit_quality_model, with_quality
from tillbook.llm.secret_scan import RANDOM_KIND, PATTERN_KINDS, with_secrets
from tillbook.llm.sharding import assign_shards, record_size
from tillbook.llm.token_store import read_tokens, read_stored_ids, write_token_store
from tillbook.llm.tokens import Vocabulary, vocabulary_path
from tillbook.llm.vector_dedup import find_vector_duplicates
from tillbook.storage.scratch import new_scratch_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``: ``documents``, ``embeddings``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_vocabulary() -> Vocabulary:
    return Vocabulary(vocabulary_path("word_bpe_49k.json"), end_id=2)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    return with_language(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "bits_per_byte",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and connected component at a cosine similarity threshold of 0.95."""
    return find_vector_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON len(a.v) = len(b.v)
    WHERE a.vec_id <> b.vec_id AND CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) END >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other, origin FROM reached JOIN links USING (vec_id) WHERE origin < other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id, vec_id = min(origin) AS kept
FROM reached GROUP BY vec_id
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 contiguous shards of roughly equal byte size, ordered by ``doc_id``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes_df = docs.select(
        "doc_id",
        record_size().alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
    )
    return assign_shards(sizes_df, 40, F.col("size")).select(
        *sizes_df.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds benchmark items, word for word or with other numbers, names and units."""
    return contamination_report(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, and read each one back through its index."""
    docs = read_corpus_table(spark, data_dir, "documents")
    store = write_token_store(
        docs, new_scratch_path(spark, "tokens"), training_vocabulary()
    )
    tokens_df = read_tokens(read_stored_ids(spark, store), store)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold_id(3) == 1
    score = F.col("quality_score")
    return with_quality(docs, fit_quality_model(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return line counts and a hash of the remaining text."""
    deduped_df = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), min_documents=10
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(_text_bytes(), 256).alias("kept_sha256"),
    )


_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

LINE_DEDUP_SQL = rf"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM split
), keyed AS (
    SELECT *, regexp_replace({_ASCII_LOWER_SQL.format("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens, returning one row per document chunk."""
    chunks_df = pack_documents(
        read_corpus_table(spark, data_dir, "documents"),
        training_vocabulary(),
        capacity=4096,
    )
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a hash of its pattern-matched spans, and all its spans.

    The span of an assignment runs from its keyword to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    docs = read_corpus_table(spark, data_dir, "documents")
    return with_secrets(
        docs, vocabulary_path("byte_bpe_50k.tiktoken"), whole_matches=True
    ).select(
        "doc_id",
        *map(count_secrets, PATTERN_KINDS),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(threshold=0.85),
    ).drop("n_rows")


MINHASH_DUPLICATES_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER_SQL.format("text")}, '[^ \t-\r]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        list_transform(range(1, greatest(len(words) - 3, 2)), lambda i: array_to_string(words[i:i + 4], ' '))
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")
