"""Run one corpus operator on a Parquet table and write the output to a new directory."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from basketline.llm import bpe
from basketline.llm.capture_index import build_capture_histories
from basketline.llm.language_model import fit_suffix_tree, score_documents
from basketline.llm.minhash import SimilarityConfig
from basketline.llm.near_duplicates import drop_near_duplicates
from basketline.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    assign_sequences,
)
from basketline.llm.pii import MIN_SCORE, redact_pii
from basketline.llm.quality import keep_good, learn_quality_rules
from basketline.llm.queries import END_ID, SEQUENCE_TOKENS, SHARDS
from basketline.llm.sharding import assign_shards, write_shards
from basketline.llm.simhash import fingerprints, find_near_pairs
from basketline.llm.token_store import write_tokens
from basketline.llm.tokenizing import narrowest_id_bytes, token_ids
from basketline.llm.warc import read_archives, write_archives
from basketline.session import build_session
from basketline.sources import paths


def filter_documents(docs: DataFrame, args: Namespace) -> None:
    """Learn and print quality rules from labels, then keep documents that pass both the fixed and learned rules."""
    rules = learn_quality_rules(docs, docs.sparkSession.read.parquet(args.labels))
    for rule in rules:
        print(f"reject if {rule}")
    keep_good(docs, rules).write.parquet(args.out)


def deduplicate(docs: DataFrame, args: Namespace) -> None:
    """Keep one document from each cluster of near duplicates."""
    drop_near_duplicates(docs, SimilarityConfig(percent=args.percent)).write.parquet(
        args.out
    )


def redact(docs: DataFrame, args: Namespace) -> None:
    """Replace personally identifiable information (PII) with placeholders."""
    redact_pii(docs, min_score=args.min_score).write.parquet(args.out)


def fingerprint(docs: DataFrame, args: Namespace) -> None:
    """Write each document's SimHash to fingerprints/ and the pairs within the Hamming radius to near/."""
    fingerprints_path = f"{args.out}/fingerprints"
    fingerprints(docs).write.parquet(fingerprints_path)
    find_near_pairs(
        docs.sparkSession.read.parquet(fingerprints_path), args.radius
    ).write.parquet(f"{args.out}/near")


def score(docs: DataFrame, args: Namespace) -> None:
    """Score each document's likelihood under a suffix tree model fitted on a training corpus."""
    score_documents(
        docs, fit_suffix_tree(docs.sparkSession.read.parquet(args.train))
    ).write.parquet(args.out)


def encode(docs: DataFrame, args: Namespace) -> None:
    """Add each document's token ids."""
    bpe.encode(docs, args.tokenizer).write.parquet(args.out)


def store(docs: DataFrame, args: Namespace) -> None:
    """Write all token ids in document order as compressed bit or byte planes with a chunk index."""
    id_bytes = narrowest_id_bytes(args.tokenizer)
    write_tokens(_encoded(docs, args, id_bytes), args.out, id_bytes, args.plane_bits)


def pack(docs: DataFrame, args: Namespace) -> None:
    """Write packed training sequences, each with its four-byte token ids and the document pieces it contains."""
    pieces = split_into_pieces(_encoded(docs, args), args.length)
    assemble_sequences(assign_sequences(pieces, args.length)).write.parquet(args.out)


def shard(docs: DataFrame, args: Namespace) -> None:
    """Shuffle the documents into shards of near-equal size, one subdirectory per shard."""
    write_shards(assign_shards(docs, args.shards), args.out)


def archive(pages: DataFrame, args: Namespace) -> None:
    """Write pages (page_id, url, html) as WARC archives, with a capture index sorted by URL and time in index/."""
    write_archives(pages, args.out)
    index = build_capture_histories(read_archives(pages.sparkSession, args.out))
    index.orderBy("position").write.parquet(f"{args.out}/index")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = build_session()
    if paths.exists(spark, args.out):
        parser.error(f"{args.out} exists already")
    args.job(spark.read.parquet(args.table), args)


def _encoded(docs: DataFrame, args: Namespace, id_bytes: int = 4) -> DataFrame:
    return docs.select(
        "doc_id", token_ids("text", args.tokenizer, id_bytes, args.end_id).alias("ids")
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="basketline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[[DataFrame, Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.add_argument("table", help="the input, as Parquet")
        subparser.add_argument("out", help="a new folder for the result")
        subparser.set_defaults(job=job)
        return subparser

    tokenizer_parser = ArgumentParser(add_help=False)
    end_id_parser = ArgumentParser(add_help=False)
    tokenizer_parser.add_argument(
        "--tokenizer", required=True, help="a file of the tokenizers library"
    )
    end_id_parser.add_argument(
        "--end-id", type=int, default=END_ID, help="the id that ends each document"
    )

    add_command("filter", filter_documents).add_argument(
        "--labels", required=True, help="a table of doc_id and quality"
    )
    add_command("dedup", deduplicate).add_argument(
        "--percent",
        type=int,
        default=SimilarityConfig.percent,
        help="the least Jaccard similarity of near duplicates",
    )
    add_command("redact", redact).add_argument(
        "--min-score",
        type=float,
        default=MIN_SCORE,
        help="the least score of a span that is replaced",
    )
    add_command("fingerprint", fingerprint).add_argument(
        "--radius",
        type=int,
        default=3,
        choices=range(5),
        help="the most bits in which close fingerprints differ",
    )
    add_command("score", score).add_argument(
        "--train", required=True, help="the documents to learn from"
    )
    add_command("encode", encode, tokenizer_parser)
    add_command("store", store, tokenizer_parser, end_id_parser).add_argument(
        "--plane-bits",
        type=int,
        default=8,
        choices=(1, 8),
        help="bit planes or byte planes",
    )
    add_command("pack", pack, tokenizer_parser, end_id_parser).add_argument(
        "--length",
        type=int,
        default=SEQUENCE_TOKENS,
        help="the most tokens in a sequence",
    )
    add_command("shard", shard).add_argument(
        "--shards", type=int, default=SHARDS, help="how many shards to make"
    )
    add_command("archive", archive)
    return parser
