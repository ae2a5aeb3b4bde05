"""Parsers for the whitespace-separated training files and the lemma dictionary.

Lines are split with native regular-expression functions, so parsing runs in
the JVM, keeps column pruning and never fails the job: a line that does not
parse goes to a reject table with its text instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import loose_date

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def fields(line: Column | str = "line") -> Column:
    """Fields of a line split at runs of spaces or tabs, ignoring leading and trailing ones."""
    c = F.col(line) if isinstance(line, str) else line
    stripped = F.regexp_replace(c, r"^[ \t]+|[ \t]+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"[ \t]+"))


def _long(field: Column) -> Column:
    return F.when(field.rlike(INTEGER), field.try_cast("bigint"))


def _label_columns(line: DataFrame) -> DataFrame:
    f = F.col("_f")
    return line.select("line", fields("line").alias("_f")).select(
        "line",
        _long(F.get(f, 0)).alias("user_id"),
        _long(F.get(f, 1)).alias("prod_id"),
        F.when(F.get(f, 2).rlike(DECIMAL), F.get(f, 2).try_cast("float")).alias("rating"),
        F.when(F.get(f, 3).isin("-1", "1"), F.get(f, 3).cast("int")).alias("label"),
        loose_date(F.get(f, 4)).alias("date"),
        (F.size(f) >= 5).alias("_enough"))


def _label_ok() -> Column:
    return (F.col("_enough") & F.col("user_id").isNotNull() & F.col("prod_id").isNotNull()
            & F.col("rating").isNotNull() & F.col("label").isNotNull() & F.col("date").isNotNull())


def parse_label_lines(label_lines: DataFrame) -> DataFrame:
    """Typed label rows (user_id, prod_id, rating, label, date) of the lines that parse."""
    return (_label_columns(label_lines).where(_label_ok())
            .select("user_id", "prod_id", "rating", "label", "date"))


def label_line_rejects(label_lines: DataFrame) -> DataFrame:
    """Label lines that do not parse, as stored."""
    return _label_columns(label_lines).where(~_label_ok()).select("line")


def _content_columns(content_lines: DataFrame) -> DataFrame:
    f = F.col("_f")
    return content_lines.select("line", fields("line").alias("_f")).select(
        "line",
        _long(F.get(f, 0)).alias("user_id"),
        _long(F.get(f, 1)).alias("prod_id"),
        loose_date(F.get(f, 2)).alias("date"),
        F.array_join(F.slice(f, 4, F.greatest(F.size(f) - 3, F.lit(0))), " ").alias("text"),
        (F.size(f) >= 3).alias("_enough"))


def _content_ok() -> Column:
    return (F.col("_enough") & F.col("user_id").isNotNull() & F.col("prod_id").isNotNull()
            & F.col("date").isNotNull())


def parse_content_lines(content_lines: DataFrame) -> DataFrame:
    """Review-text rows (user_id, prod_id, date, text) of the lines that parse."""
    return (_content_columns(content_lines).where(_content_ok())
            .select("user_id", "prod_id", "date", "text"))


def content_line_rejects(content_lines: DataFrame) -> DataFrame:
    """Review-text lines that do not parse, as stored."""
    return _content_columns(content_lines).where(~_content_ok()).select("line")


def line_rejects(label_lines: DataFrame, content_lines: DataFrame) -> DataFrame:
    """Quarantine report: (source, line, n) per distinct rejected line of each file."""
    rejected = (label_line_rejects(label_lines).select(F.lit("label").alias("source"), "line")
                .unionByName(content_line_rejects(content_lines).select(F.lit("content").alias("source"), "line")))
    return rejected.groupBy("source", "line").agg(F.count(F.lit(1)).alias("n"))


def parse_lemma_lines(lemma_lines: DataFrame) -> DataFrame:
    """Lemma dictionary as distinct (form, lemma) pairs.

    A line is the lemma, one space, then its forms separated by tabs; lines
    without a space give nothing and empty forms are dropped.
    """
    line = F.col("line")
    rest = F.expr("substr(line, instr(line, ' ') + 1)")
    return (lemma_lines.where(line.contains(" "))
            .select(F.substring_index(line, " ", 1).alias("lemma"),
                    F.explode(F.split(rest, "\t")).alias("form"))
            .where(F.col("form") != "")
            .select("form", "lemma").distinct())


def lemma_lookup(dictionary: DataFrame) -> DataFrame:
    """One lemma per form: the smallest when a form is listed under several lemmas."""
    return dictionary.groupBy("form").agg(F.min("lemma").alias("lemma"))
