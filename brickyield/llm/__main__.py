"""Run a corpus operator on a directory of tables: `python -m brickyield.llm DATA_DIR NAME`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from brickyield.llm import queries
from brickyield.session import build_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.document_languages,
        queries.toxicity_scores,
        queries.exact_copies,
        queries.near_copy_classes,
        queries.document_token_counts,
        queries.sentence_piece_round_trip,
        queries.packing_manifest,
        queries.shard_manifest,
        queries.nearest_embeddings,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and show the result or write it to Parquet."""
    parser = ArgumentParser(
        "brickyield.llm", description="Prepare a corpus for training."
    )
    parser.add_argument("data_dir", metavar="DATA_DIR")
    parser.add_argument(
        "name", choices=_QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    parser.add_argument("--output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)

    result_df = _QUERIES[args.name](build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
