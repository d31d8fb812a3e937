"""Parsing, quarantining and filtering raw corpus lines.

The filters run in a fixed order, and each line is judged by the first one it
fails: too few fields, bad year, bad count, not two tokens, not letters,
stop word.  Lines failing a parse check are malformed; the others are valid
records that the word filters may still drop.  Nothing here shuffles the
corpus: parsing is per row, and the stop list is joined by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairscore.functions import parsing as P
from pairscore.operators.joins import maybe_broadcast

DEFAULT_LIST = "default"

# Reasons a raw line does not reach the counts, in the order they are checked.
PARSE_REASONS = ("too_few_fields", "bad_year", "bad_count")
WORD_REASONS = ("not_two_tokens", "not_letters", "stop_word")


def _with_fields(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    # The split is produced once per line by a one-row generator.  As a plain
    # projection, Catalyst would inline it into every filter predicate and
    # split each line once per field test.
    split = lines.select("rec_key", "value", *carry, F.inline(F.array(F.struct(
        P.line_fields("value").alias("_fields")))))
    fields = F.col("_fields")
    return split.select(
        "rec_key", "value", *carry,
        F.size(fields).alias("_n_fields"),
        P.field(fields, 0).alias("ngram"),
        P.digits_as(P.field(fields, 1), "int").alias("year"),
        P.digits_as(P.field(fields, 2), "bigint").alias("match_count"),
    )


def _parse_reason() -> F.Column:
    return (F.when(F.col("_n_fields") < P.MIN_FIELDS, F.lit("too_few_fields"))
            .when(F.col("year").isNull(), F.lit("bad_year"))
            .when(F.col("match_count").isNull(), F.lit("bad_count")))


def parse_records(lines: DataFrame, on_error: str = "drop",
                  carry: Sequence[str] = ()) -> DataFrame:
    """Typed records ``rec_key, ngram, year, match_count`` from raw lines.

    Lines with fewer than five fields are always skipped.  With
    ``on_error="drop"`` a bad year or count drops the line; with
    ``on_error="fail"`` the job raises on the first such line.  Columns named
    in ``carry`` stay beside the record.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    parsed = _with_fields(lines, carry).where(F.col("_n_fields") >= P.MIN_FIELDS)
    if on_error == "fail":
        bad = F.col("year").isNull() | F.col("match_count").isNull()
        parsed = parsed.where(
            F.when(bad, F.raise_error(F.concat(
                F.lit("malformed year or count in record "),
                F.col("rec_key").cast("string")))).otherwise(F.lit(True)))
    return (parsed.where(F.col("year").isNotNull() & F.col("match_count").isNotNull())
            .select("rec_key", "ngram", "year", "match_count", *carry))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Lines that ``parse_records`` drops, with the first failing check."""
    return (_with_fields(lines)
            .select("rec_key", "value", _parse_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


def normalize_stop_words(stop_words: DataFrame,
                         lists: Sequence[str] | None = None) -> DataFrame:
    """``list_name, word`` trimmed, lower-cased, without blanks or repeats.

    ``lists`` keeps only the named lists; ``None`` keeps every list.
    """
    words = stop_words.select("list_name", F.lower(P.trim_space(F.col("word"))).alias("word"))
    if lists is not None:
        words = words.where(F.col("list_name").isin(list(lists)))
    return words.where(F.col("word") != "").distinct()


def stop_word_set(stop_words: DataFrame, lists: Sequence[str] | None = (DEFAULT_LIST,)) -> DataFrame:
    """The distinct words of the chosen lists, as the filters apply them."""
    return normalize_stop_words(stop_words, lists).select("word").distinct()


def split_pairs(records: DataFrame) -> DataFrame:
    """Keep records whose ngram is two ASCII-letter words; add ``w1, w2``."""
    ngram = F.col("ngram")
    return (records.where(P.is_letter_pair(ngram))
            .withColumn("w1", P.first_word(ngram))
            .withColumn("w2", P.second_word(ngram)))


def drop_stop_words(pairs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop a pair if either word, lower-cased, is in ``stop_words.word``.

    Two broadcast anti-joins: the pair table is never shuffled.  Case does
    not matter for the test, but the words keep their case.
    """
    stops = maybe_broadcast(stop_words.select("word"))
    first = pairs.join(stops, F.lower(pairs["w1"]) == stops["word"], "left_anti")
    return first.join(stops, F.lower(first["w2"]) == stops["word"], "left_anti")


def countable_records(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """The records, unchanged, whose ngram passes the word filters.

    All records of an ngram pass or fail together, so they can be sifted before
    updates are merged into them.
    """
    return drop_stop_words(split_pairs(records), stop_words).drop("w1", "w2")


def with_decade(df: DataFrame, year: str = "year") -> DataFrame:
    return df.withColumn("decade", (F.col(year) - F.col(year) % 10).cast("int"))


def time_group(group: str) -> F.Column:
    """The independent time group of a record: decade, century or one era."""
    year = F.col("year")
    if group == "decade":
        return (year - year % 10).cast("int")
    if group == "century":
        return (year - year % 100).cast("int")
    if group == "era":
        return F.lit(0).cast("int")
    raise ValueError(f"unknown time group {group!r}")


def kept_records(lines: DataFrame, stop_words: DataFrame, group: str = "decade") -> DataFrame:
    """Records that survive every filter: ``rec_key, year, <group>, w1, w2, match_count``.

    ``stop_words`` is a one-column table of normalized words (see
    ``stop_word_set``).  Repeated lines stay separate rows.
    """
    pairs = drop_stop_words(split_pairs(parse_records(lines)), stop_words)
    return pairs.select("rec_key", "year", time_group(group).alias(group),
                        "w1", "w2", "match_count")


def kept_from_records(records: DataFrame, stop_words: DataFrame,
                      group: str = "decade") -> DataFrame:
    """The word filters applied to already typed ``ngram, year, match_count`` rows."""
    pairs = drop_stop_words(split_pairs(records), stop_words)
    return pairs.select("year", time_group(group).alias(group), "w1", "w2", "match_count")


def line_filter_reasons(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Each raw line with the first filter it fails, or ``kept``.

    ``rec_key, value, year, match_count, w1, w2, reason``; the parsed
    columns are NULL where parsing stopped.
    """
    parsed = _with_fields(lines)
    ngram = F.col("ngram")
    staged = parsed.withColumn(
        "reason",
        _parse_reason()
        .when(~ngram.rlike(P.TWO_TOKENS), F.lit("not_two_tokens"))
        .when(~P.is_letter_pair(ngram), F.lit("not_letters")))
    staged = (staged
              .withColumn("w1", F.when(F.col("reason").isNull(), P.first_word(ngram)))
              .withColumn("w2", F.when(F.col("reason").isNull(), P.second_word(ngram))))
    stops = maybe_broadcast(stop_words.select("word"))
    s1 = stops.select(F.col("word").alias("_s1"))
    s2 = stops.select(F.col("word").alias("_s2"))
    flagged = (staged.join(s1, F.lower(staged["w1"]) == s1["_s1"], "left")
               .join(s2, F.lower(F.col("w2")) == s2["_s2"], "left"))
    reason = F.coalesce(
        F.col("reason"),
        F.when(F.col("_s1").isNotNull() | F.col("_s2").isNotNull(), F.lit("stop_word")),
        F.lit("kept"))
    return flagged.select("rec_key", "value", "year", "match_count", "w1", "w2",
                          reason.alias("reason"))
