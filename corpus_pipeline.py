"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Every stage except
the last returns documents with the same columns as its input.
"""

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.language import fit_language_model, with_language
from tillbook.llm.line_dedup import drop_repeated_lines
from tillbook.llm.minhash import SimilarityConfig, drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.queries import read_corpus_table, training_vocabulary
from tillbook.session import build_session
from tillbook.storage.scratch import materialize_to_parquet

MIN_LANGUAGE_SCORE = 0.5
UNCOMPRESSED_BITS_PER_BYTE = 8


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents it cannot identify.

    A document is dropped if its text is null, has no letters, or its top language has a probability below 0.5.
    Unlabelled documents get the predicted language, but are dropped if that language's model cannot compress
    the text (e.g. an unknown script). If no document is labelled, the result is empty.
    """
    scored_df = with_language(_pack_row_columns(docs), fit_language_model(docs))
    is_known_language = F.col("row.lang").isNotNull() | (
        F.col("bits_per_byte") < UNCOMPRESSED_BITS_PER_BYTE
    )
    identified_df = scored_df.filter(
        is_known_language & (F.col("lang_score") >= MIN_LANGUAGE_SCORE)
    )
    return _unpack_row_columns(
        identified_df, "lang", F.coalesce("row.lang", "lang_pred")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in ten or more documents, and drop documents left blank as a result."""
    deduped_df = drop_repeated_lines(_pack_row_columns(docs), min_documents=10)
    is_modified = F.col("n_dropped") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    return _unpack_row_columns(
        deduped_df.filter(~is_modified | F.col("text").rlike(r"\S")), "n_chars", n_chars
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences. Each output row is a document chunk with its token IDs."""
    return pack_documents(docs, training_vocabulary(), capacity=4096).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


def _pack_row_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a ``row`` struct, with text blanked, so operators cannot overwrite them."""
    return docs.withColumn("row", F.struct("*").withField("text", F.lit(""))).select(
        "doc_id", "text", "row"
    )


def _unpack_row_columns(packed_df: DataFrame, column: str, value: Column) -> DataFrame:
    """Flatten the ``row`` struct, using the current text and setting ``column`` to ``value``."""
    row = F.col("row").withField("text", F.col("text")).withField(column, value)
    return packed_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
