"""CLI for the training data operators: `python -m tallyfold.llm JOB --tables IN --output OUT`."""

import argparse
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm import queries
from tallyfold.llm.chat import expand_conversations
from tallyfold.llm.corpus import read_corpus_table
from tallyfold.llm.decontamination import drop_contaminated
from tallyfold.llm.jaccard_join import drop_near_duplicates
from tallyfold.llm.packing import assemble_sequences, pack_documents
from tallyfold.llm.seed_extend import remove_repeated_words
from tallyfold.llm.suffix_dedup import trim_documents
from tallyfold.llm.token_files import write_token_files
from tallyfold.session import build_session


def _make_table_job(
    operator: Callable[..., DataFrame], *table_names: str
) -> Callable[[SparkSession, str], DataFrame]:
    return lambda spark, data_dir: operator(
        *map(partial(read_corpus_table, spark, data_dir), table_names)
    )


PARQUET_JOBS = {
    "score-quality": queries.quality_scores,
    "score-likelihood": queries.pseudo_likelihoods,
    "nearest-vectors": queries.nearest_vectors,
    "drop-near-duplicates": _make_table_job(drop_near_duplicates, "documents"),
    "drop-contaminated": _make_table_job(drop_contaminated, "documents", "benchmark"),
    "cut-repeated-words": _make_table_job(remove_repeated_words, "documents"),
    "cut-earlier-bytes": _make_table_job(trim_documents, "documents"),
    "chat-examples": _make_table_job(expand_conversations, "conversations"),
    "pack": _make_table_job(
        lambda docs: assemble_sequences(pack_documents(docs)), "documents"
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one operator with its default settings and write its result."""
    parser = argparse.ArgumentParser(
        "tallyfold.llm", description="Prepare training data for language models."
    )
    parser.add_argument("job", choices=[*PARQUET_JOBS, "token-files"])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with one <table>.parquet per corpus table",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.job in PARQUET_JOBS:
        PARQUET_JOBS[args.job](spark, args.tables).write.parquet(args.output)
    else:
        write_token_files(
            read_corpus_table(spark, args.tables, "documents"), args.output
        )


if __name__ == "__main__":
    main()
