"""Command line: ``python -m revlens <command> ...``.

Commands:
  curate LANDING OUT            write the four keyed tables curated from LANDING into OUT
  curate-files BUSINESS USER REVIEW INCOME ZIPS OUT [--format FORMAT]
                                the same from files as delivered: three of JSON lines, two of CSV;
                                malformed lines are stored beside the tables and counted per file
  train-files LABELS TEXTS MODEL
                                train from text files of label lines and review lines, save to MODEL
  train LANDING MODEL           train the deception model from LANDING's training lines, save to MODEL
  score-tables TABLES MODEL OUT [--format FORMAT]
                                score the review table that an earlier curation stored in TABLES, export CSV to OUT
  run-files BUSINESS USER REVIEW INCOME ZIPS LABELS TEXTS OUT
                                all of it from files: curated tables, model and scored reviews, in sub-folders of OUT
  run-new BUSINESS USER REVIEW INCOME ZIPS MODEL FOLDER STEP
                                one scheduled run over newly delivered files only; FOLDER keeps tables and scores between
                                runs, which STEP numbers upwards
  store LANDING STORE           keep LANDING's users and reviews, delivered and curated, in STORE, without anyone erased from it
  erase STORE ID...             erase the users with these ids, and their reviews, from STORE
  terms LANDING OUT ID...       the most frequent terms of the restaurants with these ids, as Parquet
  score LANDING MODEL OUT       score curated reviews with the model at MODEL, export CSV to OUT
  run NAME LANDING OUT          run the analysis NAME (e.g. top_terms_all) and write it as Parquet to OUT
  list                          list the analyses ``run`` knows

The session is taken from ``SparkSession.builder.getOrCreate()``, so cluster
settings come from ``spark-submit``; a plain ``python -m`` run starts a local one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from revlens.plans import (curation, deception, delivered, network, pages, quality, ratings, reviewers, scheduled, tables, taste,
                           terms, training)
from revlens.plans.erasure import ErasableStore
from revlens.plans.inputs import Curated
from revlens.sources import lines, raw

MODULES = (tables, delivered, scheduled, taste, ratings, reviewers, quality, terms, training, network, deception, pages)


def analyses() -> dict:
    """Every runner of the plans package, by name (``<name>_at`` functions)."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.endswith("_at") and callable(getattr(module, attr)):
                found[attr[: -len("_at")]] = getattr(module, attr)
    return found


def split_of_files(spark: SparkSession, labels: str, texts: str, rejects: str):
    """Training examples of text files, split; lines that do not parse are stored and counted at ``rejects``."""
    label_lines, content_lines = raw.scan_text_lines(spark, labels), raw.scan_text_lines(spark, texts)
    lines.line_rejects(label_lines, content_lines).write.mode("overwrite").parquet(rejects)
    return training.train_test_split(training.training_examples(lines.parse_label_lines(label_lines),
                                                                lines.parse_content_lines(content_lines)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m revlens", description="Restaurant-review analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("curate")
    p.add_argument("landing")
    p.add_argument("out")
    p = sub.add_parser("curate-files")
    for name in ("business", "user", "review", "income", "zips", "out"):
        p.add_argument(name)
    p.add_argument("--format", default="parquet")
    p = sub.add_parser("score-tables")
    for name in ("tables", "model", "out"):
        p.add_argument(name)
    p.add_argument("--format", default="parquet")
    p = sub.add_parser("run-files")
    for name in ("business", "user", "review", "income", "zips", "labels", "texts", "out"):
        p.add_argument(name)
    p = sub.add_parser("run-new")
    for name in ("business", "user", "review", "income", "zips", "model", "folder"):
        p.add_argument(name)
    p.add_argument("step", type=int)
    p = sub.add_parser("store")
    p.add_argument("landing")
    p.add_argument("store")
    p = sub.add_parser("erase")
    p.add_argument("store")
    p.add_argument("ids", nargs="+")
    p = sub.add_parser("terms")
    p.add_argument("landing")
    p.add_argument("out")
    p.add_argument("ids", nargs="+")
    p = sub.add_parser("train-files")
    for name in ("labels", "texts", "model"):
        p.add_argument(name)
    p = sub.add_parser("train")
    p.add_argument("landing")
    p.add_argument("model")
    p = sub.add_parser("score")
    p.add_argument("landing")
    p.add_argument("model")
    p.add_argument("out")
    p = sub.add_parser("run")
    p.add_argument("name")
    p.add_argument("landing")
    p.add_argument("out")
    sub.add_parser("list")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(analyses())))
        return 0
    spark = SparkSession.builder.appName("revlens").getOrCreate()
    if args.command == "curate":
        tables.curate_all_at(spark, args.landing, out=args.out).show()
    elif args.command == "curate-files":
        delivered.curate_files(spark, args.business, args.user, args.review, args.income, args.zips, args.out,
                               args.format)["malformed_counts"].show(truncate=False)
    elif args.command == "score-tables":
        delivered.score_stored(spark, args.tables, args.model, args.out, args.format)
    elif args.command == "run-files":
        delivered.curate_files(spark, args.business, args.user, args.review, args.income, args.zips, f"{args.out}/tables")
        delivered.score_files(spark, f"{args.out}/tables", split_of_files(spark, args.labels, args.texts, f"{args.out}/rejects"),
                              f"{args.out}/model", f"{args.out}/scored")
    elif args.command == "run-new":
        income = curation.curate_income(raw.scan_headerless_csv(spark, args.income), raw.scan_header_csv(spark, args.zips))
        scheduled.run_files(spark, args.business, args.user, args.review, income, deception.load_model(args.model), args.folder,
                            args.step).show()
    elif args.command == "store":
        c = Curated(spark, args.landing)
        ErasableStore(spark, args.store).store(c.raw.member_raw, c.raw.review_raw, c.business, c.income)
    elif args.command == "erase":
        ErasableStore(spark, args.store).erase_users(spark.createDataFrame([(i,) for i in args.ids], "user_id string")).show()
    elif args.command == "terms":
        terms.top_terms_business_at(spark, args.landing, args.ids).write.mode("errorifexists").parquet(args.out)
    elif args.command == "train-files":
        deception.train(split_of_files(spark, args.labels, args.texts, f"{args.model}-rejects"), args.model)
    elif args.command == "train":
        deception.train_deception_model_at(spark, args.landing, model_path=args.model).show()
    elif args.command == "score":
        deception.score_reviews_at(spark, args.landing, out=args.out, model_path=args.model)
    else:
        jobs = analyses()
        if args.name not in jobs:
            parser.error(f"unknown analysis {args.name!r}; see 'list'")
        jobs[args.name](spark, args.landing).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
