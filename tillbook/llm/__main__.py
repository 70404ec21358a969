"""Run a named corpus query on a data folder."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tillbook.llm import queries
from tillbook.session import build_session

_QUERIES = (
    queries.language_id,
    queries.quality_scores,
    queries.secret_scan,
    queries.line_dedup,
    queries.minhash_duplicates,
    queries.embedding_duplicates,
    queries.benchmark_contamination,
    queries.balanced_shards,
    queries.token_files,
    queries.sequence_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in _QUERIES}
    parser = ArgumentParser("tillbook.llm", description=__doc__)
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "data_dir", help="folder of Parquet tables, such as documents.parquet"
    )
    parser.add_argument(
        "--output",
        help="new folder for the whole result; by default its first rows are shown",
    )
    args = parser.parse_args(argv)

    result = queries_by_name[args.query](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
